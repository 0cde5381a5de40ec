-- uses: facts
SELECT *, coalesce(grupo_inicial <> empresa_grupo, false) AS difiere
FROM (SELECT pozo_id, min(fecha) AS primer_mes,
             first(f.empresa_grupo ORDER BY source_rank, row_ord) AS empresa_grupo,
             any_value(yacimiento ORDER BY source_rank, row_ord) AS yacimiento,
             arg_min(f.empresa_grupo, fecha) AS grupo_inicial
      FROM facts f WHERE pozo_id IS NOT NULL GROUP BY pozo_id)

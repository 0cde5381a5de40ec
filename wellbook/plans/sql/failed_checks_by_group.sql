-- uses: flagged_rows
SELECT source_rank, empresa_grupo, chequeo, severidad, count(*) AS registros_afectados, registros,
       count(*) / registros * 100 AS pct_del_grupo
FROM flagged_rows
JOIN (SELECT source_rank, row_ord, empresa_grupo,
             count(*) OVER (PARTITION BY source_rank, empresa_grupo) AS registros
      FROM facts) USING (source_rank, row_ord)
GROUP BY source_rank, empresa_grupo, chequeo, severidad, registros

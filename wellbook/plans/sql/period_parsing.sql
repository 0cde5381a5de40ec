-- uses: parsed_rows
SELECT fuente, coalesce(periodo, anio || '-' || mes_num, '') AS periodo,
       CASE WHEN fecha IS NULL THEN 'invalido' WHEN source_rank = 1 THEN 'partes'
            WHEN length(p) = 6 THEN 'compacto' WHEN length(p) = 7 THEN 'guion'
            ELSE 'libre' END AS formato,
       fecha, count(*) AS registros
FROM parsed_rows GROUP BY 1, 2, 3, 4

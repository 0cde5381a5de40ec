-- uses: filings as named_rows, name_groups
SELECT anio, empresa_grupo, n AS informes, delays[(n + 1) // 2] AS demora_p50,
       delays[(9 * n + 9) // 10] AS demora_p90, delays[n] AS demora_max, tardios
FROM (SELECT anio, empresa_grupo, count(*) AS n, list(delay ORDER BY delay) AS delays,
             count(*) FILTER (delay > 31) AS tardios
      FROM (SELECT *, (entered::DATE - last_day(fecha))::INT AS delay
            FROM named_rows WHERE entered IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY idpozo, m ORDER BY entered, row_ord) = 1)
      JOIN name_groups ON name = empresa GROUP BY ALL)

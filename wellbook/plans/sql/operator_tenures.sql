-- uses: grouped_months
SELECT idpozo, (row_number() OVER turns)::INT AS tramo, empresa_grupo,
       lag(empresa_grupo) OVER turns AS grupo_anterior, desde, lead(desde) OVER turns AS hasta,
       meses, petroleo_m3
FROM (SELECT idpozo, empresa_grupo, island, min(fecha) AS desde, count(*) AS meses,
             sum(oil) AS petroleo_m3
      FROM (SELECT *, row_number() OVER (PARTITION BY idpozo ORDER BY m)
                      - row_number() OVER (PARTITION BY idpozo, empresa_grupo ORDER BY m) AS island
            FROM grouped_months WHERE empresa NOT IN ('', 'NAN', 'NONE'))
      GROUP BY ALL)
WINDOW turns AS (PARTITION BY idpozo ORDER BY desde)

-- uses: parsed_rows
SELECT fuente, medida,
       CASE WHEN coalesce(text, '') = '' THEN 'vacio' WHEN volume IS NULL THEN 'basura'
            WHEN volume > 0 THEN 'positivo' WHEN volume < 0 THEN 'negativo' ELSE 'cero' END AS clase,
       count(*) AS celdas, coalesce(sum(volume), 0) AS total
FROM (SELECT fuente, has, unnest(['petroleo_m3', 'gas_mm3', 'agua_m3']) AS medida,
             unnest(volume_texts) AS text, unnest(volumes) AS volume FROM parsed_rows)
WHERE list_contains(has, medida) GROUP BY ALL

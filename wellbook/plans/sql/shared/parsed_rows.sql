-- uses: four_sources as raw_rows
-- The rows of raw_rows with their date, and each volume as a number or null.
SELECT *,
       CASE WHEN year(day) BETWEEN 1000 AND 9999 THEN day END AS fecha,
       list_transform(volume_texts, lambda v:
           CASE WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END) AS volumes
FROM (
    SELECT *,
           CASE WHEN NOT list_contains(has, 'periodo') THEN
                    CASE WHEN regexp_full_match(y, '\d+') AND regexp_full_match(m, '\d+')
                         THEN TRY(make_date(TRY_CAST(y AS INT), TRY_CAST(m AS INT), 1)) END
                WHEN regexp_full_match(p, '\d{6}')
                    THEN try_strptime(p[1:4] || '-' || p[5:6], '%Y-%m')::DATE
                WHEN regexp_full_match(p, '\d{4}-\d\d') THEN try_strptime(p, '%Y-%m')::DATE
                WHEN regexp_full_match(p, '\d{4}-\d\d-\d\d') THEN try_strptime(p, '%Y-%m-%d')::DATE
                WHEN regexp_full_match(p, '\d{4}/\d\d/\d\d') THEN try_strptime(p, '%Y/%m/%d')::DATE
                WHEN regexp_full_match(p, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                    THEN try_strptime(p, '%Y-%m-%d %H:%M:%S')::DATE
           END AS day
    FROM (SELECT *, STRIP(periodo) AS p, STRIP(anio) AS y, STRIP(mes_num) AS m,
                 [STRIP(petroleo_m3), STRIP(gas_mm3), STRIP(agua_m3)] AS volume_texts
          FROM raw_rows))

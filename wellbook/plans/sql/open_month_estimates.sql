-- uses: filings
WITH known AS (
    SELECT idpozo, m, fecha, oil, date_diff('month', fecha, DATE '2026-06-30')::INT AS age
    FROM filings WHERE age >= 0 AND (entered IS NULL OR entered::DATE <= DATE '2026-06-30')
    QUALIFY row_number() OVER (PARTITION BY idpozo, m ORDER BY row_ord) = 1),
months AS (SELECT m, fecha, age, count(*) AS wells, sum(oil) AS oil FROM known GROUP BY ALL),
expected AS (
    SELECT t.m, idpozo, greatest(arg_max(k.oil, k.m), 0) AS last_oil
    FROM months t JOIN known k ON k.m BETWEEN t.m - 3 AND t.m - 1 GROUP BY t.m, idpozo),
gaps AS (
    SELECT m, count(*) FILTER (oil IS NULL) AS absent, sum(last_oil) AS expected_oil,
           coalesce(sum(last_oil) FILTER (oil IS NULL), 0) AS absent_oil,
           sum(greatest(oil, 0)) AS delivered_oil
    FROM expected LEFT JOIN known USING (idpozo, m) GROUP BY m),
usual AS (
    SELECT median(CASE WHEN expected_oil > 0 THEN absent_oil / expected_oil END) AS share,
           median(CASE WHEN expected_oil > absent_oil
                       THEN delivered_oil / (expected_oil - absent_oil) END) AS trend
    FROM gaps JOIN months USING (m) WHERE age >= 12),
estimates AS (
    SELECT *, oil + trend * greatest(absent_oil - share * expected_oil, 0) AS estimate
    FROM months LEFT JOIN gaps USING (m), usual WHERE age < 12)
SELECT strftime(fecha, '%Y-%m') AS anio_mes, age AS meses_transcurridos, wells AS pozos_informados,
       coalesce(absent, 0) AS pozos_ausentes, oil AS petroleo_informado_m3,
       CASE WHEN estimate > 0 THEN oil / estimate END AS completitud,
       estimate AS petroleo_estimado_m3
FROM estimates

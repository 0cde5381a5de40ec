-- uses: reports
-- Edits are found by slicing, because DuckDB's levenshtein counts bytes rather than characters.
WITH RECURSIVE names AS (
    SELECT empresa, regexp_replace(empresa, '[^\p{L}\p{Nd}]', '', 'g') AS s, count(*) AS registros
    FROM reports WHERE empresa NOT IN ('NAN', 'NONE') AND s <> '' GROUP BY ALL),
shortened AS (
    SELECT s, i, left(s, i - 1) || substr(s, i + 1) AS rest
    FROM (SELECT DISTINCT s, unnest(generate_series(1, length(s))) AS i FROM names)
    WHERE length(s) >= 6),
deletions AS (SELECT s, rest FROM shortened WHERE rest IN (SELECT s FROM shortened)),
links AS (
    SELECT a.s, b.s AS linked FROM shortened a JOIN shortened b USING (i, rest)
    UNION SELECT s, rest FROM deletions UNION SELECT rest, s FROM deletions),
reach AS (
    SELECT DISTINCT s, s AS other FROM names
    UNION SELECT r.s, linked FROM reach r JOIN links l ON l.s = r.other)
SELECT n.empresa, n.registros, first(o.empresa ORDER BY o.registros DESC, o.empresa) AS nombre_comun,
       count(*) AS nombres
FROM names n JOIN reach r ON r.s = n.s JOIN names o ON o.s = r.other GROUP BY ALL

-- The last source displaces no other, so only its own rows can differ between the editions.
WITH earlier AS (FROM QUERY(current_year_detail)), later AS (FROM QUERY(reissued_year_detail)),
changed AS ((FROM earlier EXCEPT FROM later) UNION ALL (FROM later EXCEPT FROM earlier))
SELECT 1 AS edicion, *, false AS reutilizada FROM QUERY(edition_parts)
UNION ALL
SELECT 2, *, archivo IS NULL AND parte NOT IN (SELECT parte FROM changed)
FROM QUERY(reissued_edition_parts)

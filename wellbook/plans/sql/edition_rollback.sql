-- The third edition is the first one again, in the files that were written for that.
SELECT 3 AS edicion, *, true AS reutilizada FROM QUERY(edition_parts)

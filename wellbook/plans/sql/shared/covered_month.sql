-- uses: well_months
-- The latest month, up to the edition's, with four fifths of the wells usual in the twelve before.
SELECT max(m) AS m FROM (
    SELECT m, count(*) AS wells,
           median(count(*)) OVER (ORDER BY m ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS usual
    FROM well_months WHERE fecha <= DATE '2026-06-30' GROUP BY m)
WHERE 5 * wells >= 4 * coalesce(usual, 0)

-- uses: reports
-- The keys whose numbers approx_source_overlap estimates.
SELECT DISTINCT source_rank, pozo_id, fecha FROM reports
WHERE pozo_id IS NOT NULL AND fecha IS NOT NULL

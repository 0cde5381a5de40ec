-- uses: well_months
-- The values whose percentiles approx_efficiency_percentiles estimates.
SELECT yacimiento, list(water / (oil + water) * 100) AS water_cuts, list(gas * 1000 / oil) AS gors
FROM well_months WHERE oil > 0 AND gas >= 0 AND water >= 0 GROUP BY ALL

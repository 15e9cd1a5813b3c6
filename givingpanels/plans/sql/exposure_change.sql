-- uses: sahie_exposure_panel
-- Per county, uninsured percentages in 2013 and 2016 and their change.
WITH p AS (
  SELECT county_fips,
         max(pct_uninsured_baseline) FILTER (WHERE year = 2013) AS baseline_2013,
         max(pct_uninsured_baseline) FILTER (WHERE year = 2016) AS baseline_2016,
         max(pct_uninsured_aca_eligible) FILTER (WHERE year = 2013) AS eligible_2013,
         max(pct_uninsured_aca_eligible) FILTER (WHERE year = 2016) AS eligible_2016
  FROM sahie_exposure_panel WHERE year IN (2013, 2016) GROUP BY county_fips
)
SELECT county_fips, baseline_2013, baseline_2016, baseline_2016 - baseline_2013 AS change_baseline,
       eligible_2013, eligible_2016, eligible_2016 - eligible_2013 AS change_eligible
FROM p

-- uses: sahie_exposure_panel, acs_county_shares
-- Estimate-file adult uninsured share against the survey's weighted uninsured rate, per county-year.
SELECT s.county_fips, s.year, s.pct_uninsured_baseline / 100 AS sahie_rate, a.uninsured_rate AS acs_rate,
       a.uninsured_rate - s.pct_uninsured_baseline / 100 AS diff, a.adult_pop
FROM sahie_exposure_panel s JOIN acs_county_shares a ON a.county_id = s.county_fips AND a.YEAR = s.year

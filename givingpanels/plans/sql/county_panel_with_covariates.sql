-- uses: county_polarization_panel, acs_county_shares, sahie_exposure_panel
-- County polarization panel with same-year survey covariates and estimate-file uninsured rates.
SELECT c.county_fips, c.cycle, c.n_donors, c.polarization_tilt, c.polarization_cf, c.pre_uninsured_rate,
       a.uninsured_rate, a.pct_poverty, a.pct_in_healthcare_industry, a.adult_pop, s.pct_uninsured_baseline
FROM county_polarization_panel c
LEFT JOIN acs_county_shares a ON a.county_id = c.county_fips AND a.YEAR = c.cycle
LEFT JOIN sahie_exposure_panel s ON s.county_fips = c.county_fips AND s.year = c.cycle

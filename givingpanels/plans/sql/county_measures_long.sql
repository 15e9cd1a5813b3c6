-- uses: county_polarization_panel
-- County panel measures as long rows; NULL values are left out.
SELECT county_fips, cycle, measure, value FROM (
  UNPIVOT county_polarization_panel
  ON sd_tilt, polarization_tilt, share_L_tilt, share_R_tilt, sd_cf_ideology, mean_cf_ideology,
     polarization_cf, share_L_cf, share_R_cf
  INTO NAME measure VALUE value
) WHERE value IS NOT NULL

-- uses: incumbent_donor_panel
-- State x cycle dispersion and two-pole polarization; a donor counts once per county row.
SELECT state_fips, cycle, count(*) AS n_donors, count(DISTINCT county_fips) AS n_counties,
       stddev_samp(tilt) AS sd_tilt,
       4 * avg(CAST(tilt < -0.75 AS INTEGER)) * avg(CAST(tilt > 0.75 AS INTEGER)) AS polarization_tilt,
       avg(CAST(tilt < -0.75 AS INTEGER)) AS share_L_tilt,
       avg(CAST(tilt > 0.75 AS INTEGER)) AS share_R_tilt,
       stddev_samp(cf_ideology) AS sd_cf_ideology,
       avg(cf_ideology) AS mean_cf_ideology,
       4 * avg(CAST(cf_ideology < -0.75 AS INTEGER)) * avg(CAST(cf_ideology > 0.75 AS INTEGER)) AS polarization_cf,
       avg(CAST(cf_ideology < -0.75 AS INTEGER)) AS share_L_cf,
       avg(CAST(cf_ideology > 0.75 AS INTEGER)) AS share_R_cf
FROM incumbent_donor_panel GROUP BY state_fips, cycle HAVING count(*) >= 5

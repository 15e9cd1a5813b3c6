-- uses: incumbent_donor_panel, county_polarization_panel
-- Sizes of the donor and county panels per cycle.
SELECT 'donor' AS panel, cycle, count(*) AS n_rows, count(DISTINCT county_fips) AS n_counties, count(DISTINCT state_fips) AS n_states,
       count(DISTINCT cid) AS n_donors, sum(total_amount) AS total_amount, CAST(NULL AS DOUBLE) AS mean_polarization_tilt
FROM incumbent_donor_panel GROUP BY cycle
UNION ALL
SELECT 'county', cycle, count(*), count(DISTINCT county_fips), count(DISTINCT state_fips), NULL, NULL, avg(polarization_tilt)
FROM county_polarization_panel GROUP BY cycle

-- uses: incumbent_donor_panel, county_polarization_panel
-- Rows, donors, counties, states and cycle range of the donor and county panels, per cycle and overall.
WITH rows_ AS (
  SELECT 'donor' AS panel, cycle, cid, county_fips, state_fips FROM incumbent_donor_panel
  UNION ALL
  SELECT 'county', cycle, NULL, county_fips, state_fips FROM county_polarization_panel
)
SELECT panel, cycle, count(*) AS n_rows,
       CASE WHEN panel = 'donor' THEN count(DISTINCT cid) END AS n_donors,
       count(DISTINCT county_fips) AS n_counties, count(DISTINCT state_fips) AS n_states,
       min(cycle) AS min_cycle, max(cycle) AS max_cycle
FROM rows_ GROUP BY GROUPING SETS ((panel, cycle), (panel))

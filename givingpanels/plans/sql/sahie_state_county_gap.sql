-- uses: sahie_latest_version
-- State adult population and uninsured counts against the sums over their county rows.
WITH a AS (
  SELECT * FROM sahie_latest_version
  WHERE agecat = 1 AND racecat = 0 AND sexcat = 0 AND iprcat = 0 AND geocat IN (40, 50)
),
g AS (
  SELECT year, statefips,
         max(nipr) FILTER (WHERE geocat = 40) AS state_nipr,
         sum(nipr) FILTER (WHERE geocat = 50) AS county_nipr,
         max(nui) FILTER (WHERE geocat = 40) AS state_nui,
         sum(nui) FILTER (WHERE geocat = 50) AS county_nui,
         count(*) FILTER (WHERE geocat = 50) AS n_counties
  FROM a GROUP BY year, statefips
)
SELECT year, statefips, state_nipr, county_nipr, county_nipr - state_nipr AS gap_nipr,
       state_nui, county_nui, county_nui - state_nui AS gap_nui, n_counties
FROM g

-- uses: sahie_latest_version
-- County x year adult population by sex.
WITH p AS (
  SELECT year, lpad(CAST(statefips AS VARCHAR), 2, '0') || lpad(CAST(countyfips AS VARCHAR), 3, '0') AS county_fips,
         max(nipr) FILTER (WHERE sexcat = 0) AS pop_all,
         max(nipr) FILTER (WHERE sexcat = 1) AS pop_male,
         max(nipr) FILTER (WHERE sexcat = 2) AS pop_female
  FROM sahie_latest_version
  WHERE geocat = 50 AND agecat = 1 AND racecat = 0 AND iprcat = 0 AND statefips IS NOT NULL AND countyfips IS NOT NULL
  GROUP BY ALL
)
SELECT year, county_fips, pop_all, pop_male, pop_female,
       100.0 * pop_male / nullif(pop_all, 0) AS pct_male, 100.0 * pop_female / nullif(pop_all, 0) AS pct_female
FROM p

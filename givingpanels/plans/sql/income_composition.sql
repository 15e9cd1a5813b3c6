-- uses: sahie_latest_version
-- County x year adult shares in the five overlapping income-to-poverty bands.
WITH p AS (
  SELECT year, lpad(CAST(statefips AS VARCHAR), 2, '0') || lpad(CAST(countyfips AS VARCHAR), 3, '0') AS county_fips,
         max(nipr) FILTER (WHERE iprcat = 0) AS n0, max(nipr) FILTER (WHERE iprcat = 1) AS n1,
         max(nipr) FILTER (WHERE iprcat = 2) AS n2, max(nipr) FILTER (WHERE iprcat = 3) AS n3,
         max(nipr) FILTER (WHERE iprcat = 4) AS n4, max(nipr) FILTER (WHERE iprcat = 5) AS n5
  FROM sahie_latest_version
  WHERE geocat = 50 AND agecat = 1 AND racecat = 0 AND sexcat = 0 AND statefips IS NOT NULL AND countyfips IS NOT NULL
  GROUP BY ALL
)
SELECT year, county_fips, 100.0 * n3 / nullif(n0, 0) AS pct_income_below_138fpl,
       100.0 * n1 / nullif(n0, 0) AS pct_income_below_200fpl, 100.0 * n2 / nullif(n0, 0) AS pct_income_below_250fpl,
       100.0 * n4 / nullif(n0, 0) AS pct_income_below_400fpl, 100.0 * n5 / nullif(n0, 0) AS pct_income_138_to_400fpl
FROM p

-- uses: donor_cycle_measures, donor_county_allocation, incumbent_cohort
-- Per cycle and incumbent cohort: cross-county mean and 95% interval of L, R, Pi and sd_p.
WITH cells AS (
  SELECT k.cohort, a.county_fips, a.cycle,
         avg(CAST(a.cf_ideology < -0.75 AS DOUBLE)) AS L,
         avg(CAST(a.cf_ideology > 0.75 AS DOUBLE)) AS R,
         stddev_samp(a.cf_ideology) AS sd_p
  FROM donor_county_allocation a JOIN incumbent_cohort k ON k.cid = a.cid
  WHERE a.cf_ideology IS NOT NULL
  GROUP BY k.cohort, a.county_fips, a.cycle
),
long AS (
  SELECT cohort, cycle, 'L' AS measure, L AS value FROM cells
  UNION ALL SELECT cohort, cycle, 'R', R FROM cells
  UNION ALL SELECT cohort, cycle, 'Pi', 4 * L * R FROM cells
  UNION ALL SELECT cohort, cycle, 'sd_p', sd_p FROM cells
)
SELECT cycle, cohort, measure, avg(value) AS mean,
       avg(value) - 1.96 * stddev_samp(value) / sqrt(count(value)) AS ci_lo,
       avg(value) + 1.96 * stddev_samp(value) / sqrt(count(value)) AS ci_hi
FROM long WHERE value IS NOT NULL
GROUP BY cycle, cohort, measure

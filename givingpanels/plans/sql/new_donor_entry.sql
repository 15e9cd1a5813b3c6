-- uses: donor_cycle_measures, donor_county_allocation
-- Per county and cycle, first-time physician donors against returning ones.
WITH first AS (SELECT cid, min(cycle) AS first_cycle FROM donor_cycle_measures GROUP BY cid),
a AS (
  SELECT a.county_fips, a.cycle, a.cycle = f.first_cycle AS is_new
  FROM donor_county_allocation a LEFT JOIN first f ON f.cid = a.cid
)
SELECT county_fips, cycle, count(*) AS n_donors, count(*) FILTER (WHERE is_new) AS n_new,
       count(*) - count(*) FILTER (WHERE is_new) AS n_returning,
       count(*) FILTER (WHERE is_new) / count(*) AS new_share
FROM a GROUP BY county_fips, cycle

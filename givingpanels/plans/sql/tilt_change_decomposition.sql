-- uses: donor_county_allocation
-- Change in a county's mean tilt since the cycle before: staying, entering and leaving donors.
WITH t AS (SELECT county_fips, cid, cycle, tilt FROM donor_county_allocation WHERE tilt IS NOT NULL),
cells AS (SELECT county_fips, cycle, count(*) AS n, avg(tilt) AS mean FROM t GROUP BY ALL),
stayers AS (
  SELECT b.county_fips, b.cycle, count(*) AS n, avg(a.tilt) AS mean_before, avg(b.tilt) AS mean_now
  FROM t a JOIN t b ON a.county_fips = b.county_fips AND a.cid = b.cid AND a.cycle = b.cycle - 2
  GROUP BY ALL
)
SELECT now.county_fips, before.cycle AS prev_cycle, now.cycle, coalesce(s.n, 0) AS n_stayers,
       before.n - coalesce(s.n, 0) AS n_leavers, now.n - coalesce(s.n, 0) AS n_entrants,
       now.mean - before.mean AS change, s.mean_now - s.mean_before AS conversion,
       now.mean - s.mean_now AS entry, s.mean_before - before.mean AS exit
FROM cells now JOIN cells before ON before.county_fips = now.county_fips AND before.cycle = now.cycle - 2
LEFT JOIN stayers s ON s.county_fips = now.county_fips AND s.cycle = now.cycle

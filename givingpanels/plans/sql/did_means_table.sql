-- uses: baseline_exposure, county_polarization_panel
-- Mean polarization before and after 2010 in high and low baseline-exposure counties, and their difference of differences.
WITH r AS (
  SELECT * FROM county_polarization_panel WHERE pre_uninsured_rate IS NOT NULL AND polarization_tilt IS NOT NULL
),
med AS (
  SELECT quantile_cont(pre_uninsured_rate, 0.5) AS m
  FROM baseline_exposure WHERE county_fips IN (SELECT county_fips FROM r)
),
t AS (
  SELECT r.pre_uninsured_rate > med.m AS high, r.cycle >= 2010 AS post, r.polarization_tilt
  FROM r CROSS JOIN med
),
cells AS (
  SELECT high, post, count(*) AS n, avg(polarization_tilt) AS mean_polarization_tilt FROM t GROUP BY high, post
)
SELECT high, post, n, mean_polarization_tilt FROM cells
UNION ALL
SELECT NULL, NULL, sum(n),
       (max(mean_polarization_tilt) FILTER (WHERE high AND post) - max(mean_polarization_tilt) FILTER (WHERE high AND NOT post))
       - (max(mean_polarization_tilt) FILTER (WHERE NOT high AND post) - max(mean_polarization_tilt) FILTER (WHERE NOT high AND NOT post))
FROM cells

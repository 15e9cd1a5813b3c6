-- uses: baseline_exposure, county_polarization_panel
-- Baseline exposure terciles and their mean polarization per cycle.
WITH r AS (
  SELECT county_fips,
         CAST(1 + floor(3 * (rank() OVER (ORDER BY pre_uninsured_rate) - 1) / count(*) OVER ()) AS INTEGER) AS tercile
  FROM baseline_exposure
)
SELECT r.tercile, c.cycle, count(*) AS n_counties, avg(c.polarization_tilt) AS mean_polarization_tilt,
       avg(c.polarization_cf) AS mean_polarization_cf, avg(c.sd_tilt) AS mean_sd_tilt
FROM r JOIN county_polarization_panel c ON c.county_fips = r.county_fips
GROUP BY r.tercile, c.cycle

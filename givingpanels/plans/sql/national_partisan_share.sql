-- uses: donor_cycle_measures
-- Per cycle, the Republican share of physicians' two-party dollars and the tilt tail shares.
SELECT cycle, count(*) AS n_donors, sum(dem_amount) AS dem_amount, sum(rep_amount) AS rep_amount,
       CASE WHEN sum(dem_amount) + sum(rep_amount) > 0
            THEN sum(rep_amount) / (sum(dem_amount) + sum(rep_amount)) END AS rep_dollar_share,
       count(tilt) AS n_with_tilt,
       avg(CAST(tilt < -0.75 AS DOUBLE)) AS share_L,
       avg(CAST(tilt > 0.75 AS DOUBLE)) AS share_R,
       avg(tilt) AS mean_tilt
FROM donor_cycle_measures GROUP BY cycle

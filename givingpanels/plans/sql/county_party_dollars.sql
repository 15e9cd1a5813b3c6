-- uses: donor_county_allocation
-- Allocated physician dollars by party per county and cycle, all physician donors.
SELECT county_fips, cycle, count(*) AS n_donors,
       coalesce(sum(dem_amount), 0) AS dem_amount, coalesce(sum(rep_amount), 0) AS rep_amount,
       coalesce(sum(all_amount), 0) AS all_amount,
       CASE WHEN coalesce(sum(dem_amount), 0) + coalesce(sum(rep_amount), 0) > 0
            THEN coalesce(sum(rep_amount), 0) / (coalesce(sum(dem_amount), 0) + coalesce(sum(rep_amount), 0)) END
         AS rep_share_dollars
FROM donor_county_allocation GROUP BY county_fips, cycle

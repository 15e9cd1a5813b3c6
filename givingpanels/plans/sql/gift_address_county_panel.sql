-- uses: gift_latest_filing, crosswalk_clean
-- Polarization by county and cycle of rostered donors who gave by 2008, placed by the ZIP on most of their dollars.
WITH digits AS (
  SELECT *, nullif(regexp_replace(contributor_zipcode, '[^0-9]', '', 'g'), '') AS z,
         upper(regexp_replace(contributor_state, '\s', '', 'g')) AS st,
         TRY_CAST(recipient_party AS DOUBLE) AS party
  FROM gift_latest_filing
  WHERE amount > 0 AND cycle IS NOT NULL AND cid IN (SELECT cid FROM donor_roster WHERE cid IS NOT NULL)
),
gifts AS (
  SELECT cid, cycle, amount, party,
         lpad(substr(CASE WHEN length(z) = 8 AND st IN ('CT', 'MA', 'ME', 'NH', 'NJ', 'PR', 'RI', 'VT')
                          THEN '0' || z ELSE z END, 1, 5), 5, '0') AS zip5
  FROM digits
),
tilts AS (
  SELECT cid, cycle, sum(CASE WHEN party = 200 THEN amount WHEN party = 100 THEN -amount END)
                     / sum(CASE WHEN party IN (100, 200) THEN amount END) AS tilt
  FROM gifts GROUP BY ALL
),
homes AS (
  SELECT cid, cycle, zip5 FROM gifts WHERE zip5 IS NOT NULL GROUP BY cid, cycle, zip5
  QUALIFY row_number() OVER (PARTITION BY cid, cycle ORDER BY sum(amount) DESC, zip5) = 1
),
moves AS (SELECT *, lag(zip5) OVER (PARTITION BY cid ORDER BY cycle) AS previous FROM homes),
placed AS (
  SELECT county_fips, cycle, tilt, zip5 <> previous AS moved
  FROM moves JOIN tilts USING (cid, cycle) JOIN crosswalk_clean USING (zip5)
  WHERE tilt IS NOT NULL AND cid IN (SELECT cid FROM gifts WHERE cycle <= 2008)
)
SELECT county_fips, cycle, count(*) AS n_donors, count(*) FILTER (moved) AS n_moved, stddev_samp(tilt) AS sd_tilt,
       avg((tilt < -0.75)::INT) AS share_L_tilt, avg((tilt > 0.75)::INT) AS share_R_tilt,
       4 * avg((tilt < -0.75)::INT) * avg((tilt > 0.75)::INT) AS polarization_tilt
FROM placed GROUP BY ALL HAVING count(*) >= 5

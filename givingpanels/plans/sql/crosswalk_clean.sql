-- Cleaned crosswalk: padded ZIP and county codes, usable weights, one row per pair.
WITH c AS (
  SELECT lpad(substr(nullif(regexp_replace(zip5, '[^0-9]', '', 'g'), ''), 1, 5), 5, '0') AS zip5,
         CASE WHEN regexp_full_match(trim(county_fips, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[0-9]+')
                   AND TRY_CAST(trim(county_fips, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS BIGINT) < 100000
              THEN lpad(CAST(TRY_CAST(trim(county_fips, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS BIGINT) AS VARCHAR), 5, '0') END AS county_fips,
         county_state, county_assignment_weight
  FROM zip_county
)
SELECT zip5, county_fips, min(county_state) AS county_state,
       CAST(substr(county_fips, 1, 2) AS INTEGER) AS state_fips,
       max(county_assignment_weight) AS county_assignment_weight
FROM c
WHERE zip5 IS NOT NULL AND county_fips IS NOT NULL AND county_assignment_weight IS NOT NULL
GROUP BY zip5, county_fips

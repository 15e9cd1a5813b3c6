-- uses: donor_cycle_measures, crosswalk_clean
-- Per cycle, donor-cycles that lose their ZIP or find no crosswalk county, and the dollars lost.
WITH d AS (
  SELECT cycle, two_party_total,
         lpad(substr(CASE WHEN length(z) = 8 AND st IN ('CT', 'MA', 'ME', 'NH', 'NJ', 'PR', 'RI', 'VT')
                          THEN '0' || z ELSE z END, 1, 5), 5, '0') AS zip5
  FROM (SELECT *, nullif(regexp_replace(contributor_zipcode, '[^0-9]', '', 'g'), '') AS z,
               upper(regexp_replace(contributor_state, '\s', '', 'g')) AS st FROM donor_cycle_measures)
),
z AS (SELECT zip5, count(DISTINCT county_fips) AS n_cty FROM crosswalk_clean GROUP BY zip5),
j AS (SELECT d.*, z.n_cty FROM d LEFT JOIN z ON z.zip5 = d.zip5)
SELECT cycle, count(*) AS n_donor_cycles,
       count(*) FILTER (WHERE zip5 IS NULL) AS n_no_zip,
       count(*) FILTER (WHERE zip5 IS NOT NULL AND n_cty IS NULL) AS n_unmatched,
       count(*) FILTER (WHERE n_cty IS NOT NULL) AS n_matched,
       count(*) FILTER (WHERE n_cty > 1) AS n_split,
       coalesce(sum(two_party_total) FILTER (WHERE n_cty IS NULL), 0) AS dollars_lost
FROM j GROUP BY cycle

-- Donor-cycle dollars allocated to counties.
WITH phys AS (
WITH c AS (
  SELECT matrix_row, cid, contributor_type,
         lower(trim(coalesce(most_recent_contributor_occupation, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS occ
  FROM contributors
)
SELECT matrix_row, cid,
       coalesce(contributor_type = 'I', false)
       AND regexp_matches(occ, '(?:\bphysician\b)|(?:medical doctor)|(?:doctor of medicine)|(?:\bsurgeon\b)|(?:anesthesiolog)|(?:psychiatrist)|(?:pediatrician)|(?:radiologist)|(?:cardiolog)|(?:dermatolog)|(?:neurolog)|(?:ophthalmolog)|(?:urologist)|(?:hospitalist)|(?:neurosurgeon)|(?:oncolog)|(?:internist)|(?:family physician)|(?:family medicine)|(?:emergency physician)|(?:obstetrician)|(?:gynecolog)|(?:orthop(?:ae)?dic surgeon)|(?:otolaryngolog)|(?:gastroenterolog)|(?:nephrolog)|(?:pulmonolog)|(?:endocrinolog)|(?:pathologist)')
       AND NOT regexp_matches(occ, 'assistant|optometr|chiropract|dentist|physical therapist|physicist|speech patholog|podiatr|acupuncture|veterinary|nurse anesthet|pathologist assistant|physician assistant')
       AS is_physician
FROM c

),
rec AS (
  SELECT matrix_col, cycle,
         CASE WHEN lower(trim(party, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) IN ('100', 'democrat', 'democratic', 'dem', 'd') THEN 'democrat'
              WHEN lower(trim(party, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) IN ('200', 'republican', 'rep', 'gop', 'r') THEN 'republican'
         END AS recipient_party,
         CASE WHEN isnan(recipient_cfscore) THEN NULL ELSE recipient_cfscore END AS recipient_cfscore
  FROM recipient_cycles
),
contrib AS (
  SELECT m.matrix_row, m.matrix_col, c.cid, r.cycle, m.amount, r.recipient_cfscore, r.recipient_party,
         c.most_recent_contributor_zipcode AS contributor_zipcode,
         c.most_recent_contributor_state AS contributor_state,
         CASE WHEN isnan(c.contributor_cfscore) THEN NULL ELSE c.contributor_cfscore END AS contributor_cfscore
  FROM matrix_cells m
  JOIN contributors c ON c.matrix_row = m.matrix_row
  JOIN phys p ON p.matrix_row = c.matrix_row AND p.is_physician
  JOIN rec r ON r.matrix_col = m.matrix_col
  WHERE r.cycle BETWEEN 1980 AND 2024
),
valid AS (
  SELECT * FROM contrib WHERE cid IS NOT NULL AND cycle IS NOT NULL AND amount > 0
),
sums AS (
  SELECT cid, cycle,
         coalesce(sum(CASE WHEN recipient_party = 'democrat' THEN amount END), 0) AS dem_amount,
         coalesce(sum(CASE WHEN recipient_party = 'republican' THEN amount END), 0) AS rep_amount,
         coalesce(sum(amount), 0) AS all_amount,
         coalesce(sum(CASE WHEN recipient_cfscore IS NOT NULL THEN amount END), 0) AS scored_amount,
         coalesce(sum(amount * recipient_cfscore), 0) AS cf_weighted_amount,
         arg_min(contributor_zipcode, matrix_row) AS contributor_zipcode_any,
         min(matrix_row) AS first_row,
         arg_min(contributor_cfscore, matrix_row) FILTER (WHERE contributor_cfscore IS NOT NULL) AS contributor_cfscore
  FROM valid GROUP BY cid, cycle
),
firstgeo AS (
  SELECT DISTINCT v.cid, v.cycle, v.contributor_zipcode, v.contributor_state
  FROM valid v JOIN sums s ON s.cid = v.cid AND s.cycle = v.cycle AND v.matrix_row = s.first_row
),
donor_cycle AS (
  SELECT s.cid, s.cycle, dem_amount, rep_amount, all_amount, scored_amount, cf_weighted_amount,
         dem_amount + rep_amount AS two_party_total,
         CASE WHEN dem_amount + rep_amount > 0 THEN (rep_amount - dem_amount) / (dem_amount + rep_amount) END AS tilt,
         CASE WHEN dem_amount + rep_amount > 0 THEN rep_amount / (dem_amount + rep_amount) END AS republican_share,
         CASE WHEN scored_amount > 0 THEN cf_weighted_amount / scored_amount END AS cf_ideology,
         g.contributor_zipcode, g.contributor_state, s.contributor_cfscore
  FROM sums s JOIN firstgeo g ON g.cid = s.cid AND g.cycle = s.cycle
),
xw_raw AS (
  SELECT lpad(substr(nullif(regexp_replace(zip5, '[^0-9]', '', 'g'), ''), 1, 5), 5, '0') AS zip5,
         CASE WHEN regexp_full_match(trim(county_fips, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[0-9]+')
                   AND TRY_CAST(trim(county_fips, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS BIGINT) < 100000
              THEN lpad(CAST(TRY_CAST(trim(county_fips, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS BIGINT) AS VARCHAR), 5, '0') END AS county_fips,
         county_state, county_assignment_weight
  FROM zip_county
),
xw AS (
  SELECT zip5, county_fips, CAST(substr(county_fips, 1, 2) AS INTEGER) AS state_fips,
         max(county_assignment_weight) AS w
  FROM xw_raw
  WHERE zip5 IS NOT NULL AND county_fips IS NOT NULL AND county_assignment_weight IS NOT NULL
  GROUP BY zip5, county_fips
),
dz AS (
  SELECT *, lpad(substr(CASE WHEN length(z) = 8 AND st IN ('CT', 'MA', 'ME', 'NH', 'NJ', 'PR', 'RI', 'VT')
                             THEN '0' || z ELSE z END, 1, 5), 5, '0') AS zip5
  FROM (SELECT *, nullif(regexp_replace(contributor_zipcode, '[^0-9]', '', 'g'), '') AS z,
               upper(regexp_replace(contributor_state, '\s', '', 'g')) AS st FROM donor_cycle)
),
alloc AS (
  SELECT d.cid, x.county_fips, x.state_fips, d.cycle, d.tilt, d.republican_share, d.cf_ideology,
         d.contributor_cfscore, d.dem_amount * x.w AS dem_amount, d.rep_amount * x.w AS rep_amount,
         d.all_amount * x.w AS all_amount, d.two_party_total * x.w AS total_amount,
         d.scored_amount * x.w AS scored_amount, d.cf_weighted_amount * x.w AS cf_weighted_amount
  FROM dz d JOIN xw x ON x.zip5 = d.zip5
)
SELECT * FROM alloc

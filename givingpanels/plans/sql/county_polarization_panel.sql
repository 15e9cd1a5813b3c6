-- County x cycle polarization of incumbent physician donors with exposure.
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
),
panel AS (
  SELECT cid, county_fips, state_fips, cycle, tilt, republican_share, cf_ideology, contributor_cfscore,
         dem_amount, rep_amount, total_amount, scored_amount, cf_weighted_amount
  FROM alloc
  WHERE tilt IS NOT NULL AND cid IN (SELECT cid FROM donor_cycle WHERE cycle <= 2008)
),
hnames AS (
  SELECT file_name, line_no, list_transform(string_split(line, ','), lambda x: lower(trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)))) AS names
  FROM sahie_lines
),
hdr AS (
  SELECT file_name, min(line_no) AS header_line FROM hnames
  WHERE list_contains(names, 'statefips') AND list_contains(names, 'geocat') GROUP BY file_name
),
h AS (SELECT n.file_name, n.line_no AS header_line, n.names FROM hnames n JOIN hdr ON hdr.file_name = n.file_name AND n.line_no = hdr.header_line),
body AS (
  SELECT l.file_name, l.line_no, string_split(regexp_replace(l.line, '"[^"]*"', 'q', 'g'), ',') AS f, h.names
  FROM sahie_lines l JOIN h ON l.file_name = h.file_name AND l.line_no > h.header_line
),
fields AS (
  SELECT file_name, line_no, CAST(regexp_extract(file_name, '([0-9]{4})', 1) AS INTEGER) AS year,
         nullif(trim(f[list_position(names, 'version')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '') AS version,
         CASE WHEN regexp_full_match(trim(f[list_position(names, 'statefips')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[list_position(names, 'statefips')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS INTEGER) END AS statefips,
         CASE WHEN regexp_full_match(trim(f[list_position(names, 'countyfips')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[list_position(names, 'countyfips')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS INTEGER) END AS countyfips,
         CASE WHEN regexp_full_match(trim(f[list_position(names, 'geocat')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[list_position(names, 'geocat')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS INTEGER) END AS geocat,
         CASE WHEN regexp_full_match(trim(f[list_position(names, 'agecat')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[list_position(names, 'agecat')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS INTEGER) END AS agecat,
         CASE WHEN regexp_full_match(trim(f[list_position(names, 'racecat')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[list_position(names, 'racecat')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS INTEGER) END AS racecat,
         CASE WHEN regexp_full_match(trim(f[list_position(names, 'sexcat')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[list_position(names, 'sexcat')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS INTEGER) END AS sexcat,
         CASE WHEN regexp_full_match(trim(f[list_position(names, 'iprcat')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[list_position(names, 'iprcat')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS INTEGER) END AS iprcat,
         CASE WHEN regexp_full_match(trim(f[list_position(names, 'nipr')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[list_position(names, 'nipr')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS nipr,
         CASE WHEN regexp_full_match(trim(f[list_position(names, 'nui')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[list_position(names, 'nui')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS nui,
         CASE WHEN regexp_full_match(trim(f[list_position(names, 'nic')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[list_position(names, 'nic')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS nic,
         CASE WHEN regexp_full_match(trim(f[list_position(names, 'pctui')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[list_position(names, 'pctui')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS pctui
  FROM body
  WHERE len(f) = len(names)
    AND regexp_full_match(trim(f[list_position(names, 'geocat')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+')
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY year, statefips, countyfips, geocat, agecat, racecat, sexcat, iprcat
    ORDER BY CASE WHEN lower(trim(coalesce(version, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'original' THEN 1 ELSE 2 END DESC, line_no DESC) AS rn
  FROM fields
),
latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
adult AS (
  SELECT * FROM latest WHERE geocat = 50 AND agecat = 1 AND racecat = 0
    AND statefips IS NOT NULL AND countyfips IS NOT NULL
),
cy AS (
  SELECT year, statefips, countyfips,
         count(*) FILTER (WHERE sexcat = 0 AND iprcat = 0) AS base,
         max(nipr) FILTER (WHERE sexcat = 0 AND iprcat = 0) AS pop_18_64,
         max(nui) FILTER (WHERE sexcat = 0 AND iprcat = 0) AS uninsured_18_64_all_income,
         max(nipr) FILTER (WHERE sexcat = 0 AND iprcat = 3) AS pop_18_64_below_138fpl,
         max(nui) FILTER (WHERE sexcat = 0 AND iprcat = 3) AS uninsured_18_64_below_138fpl,
         max(nipr) FILTER (WHERE sexcat = 1 AND iprcat = 0) AS male,
         max(nipr) FILTER (WHERE sexcat = 2 AND iprcat = 0) AS female,
         max(nipr) FILTER (WHERE sexcat = 0 AND iprcat = 1) AS b200,
         max(nipr) FILTER (WHERE sexcat = 0 AND iprcat = 2) AS b250,
         max(nipr) FILTER (WHERE sexcat = 0 AND iprcat = 4) AS b400,
         max(nipr) FILTER (WHERE sexcat = 0 AND iprcat = 5) AS b138_400
  FROM adult GROUP BY year, statefips, countyfips
),
exposure_panel AS (
  SELECT year, statefips, countyfips, lpad(CAST(statefips AS VARCHAR), 2, '0') || lpad(CAST(countyfips AS VARCHAR), 3, '0') AS county_fips,
         pop_18_64, uninsured_18_64_all_income, pop_18_64_below_138fpl, uninsured_18_64_below_138fpl,
         100.0 * uninsured_18_64_all_income / nullif(pop_18_64, 0) AS pct_uninsured_baseline,
         100.0 * uninsured_18_64_below_138fpl / nullif(pop_18_64, 0) AS pct_uninsured_aca_eligible,
         100.0 * male / nullif(pop_18_64, 0) AS pct_male,
         100.0 * female / nullif(pop_18_64, 0) AS pct_female,
         100.0 * pop_18_64_below_138fpl / nullif(pop_18_64, 0) AS pct_income_below_138fpl,
         100.0 * b200 / nullif(pop_18_64, 0) AS pct_income_below_200fpl,
         100.0 * b250 / nullif(pop_18_64, 0) AS pct_income_below_250fpl,
         100.0 * b400 / nullif(pop_18_64, 0) AS pct_income_below_400fpl,
         100.0 * b138_400 / nullif(pop_18_64, 0) AS pct_income_138_to_400fpl
  FROM cy WHERE base > 0
),
baseline AS (
  SELECT county_fips, avg(pct_uninsured_aca_eligible / 100.0) AS pre_uninsured_rate,
         CAST(count(pct_uninsured_aca_eligible) AS INTEGER) AS n_years
  FROM exposure_panel WHERE year IN (2008, 2009) AND pct_uninsured_aca_eligible IS NOT NULL
  GROUP BY county_fips
),
cells AS (
  SELECT county_fips, state_fips, cycle, count(*) AS n_donors,
         stddev_samp(tilt) AS sd_tilt,
         4 * avg(CAST(tilt < -0.75 AS INTEGER)) * avg(CAST(tilt > 0.75 AS INTEGER)) AS polarization_tilt,
         avg(CAST(tilt < -0.75 AS INTEGER)) AS share_L_tilt,
         avg(CAST(tilt > 0.75 AS INTEGER)) AS share_R_tilt,
         stddev_samp(cf_ideology) AS sd_cf_ideology,
         avg(cf_ideology) AS mean_cf_ideology,
         4 * avg(CAST(cf_ideology < -0.75 AS INTEGER)) * avg(CAST(cf_ideology > 0.75 AS INTEGER)) AS polarization_cf,
         avg(CAST(cf_ideology < -0.75 AS INTEGER)) AS share_L_cf,
         avg(CAST(cf_ideology > 0.75 AS INTEGER)) AS share_R_cf
  FROM panel GROUP BY county_fips, state_fips, cycle HAVING count(*) >= 5
)
SELECT c.county_fips, c.state_fips, c.cycle, c.n_donors, b.pre_uninsured_rate, c.sd_tilt, c.polarization_tilt,
       c.share_L_tilt, c.share_R_tilt, c.sd_cf_ideology, c.mean_cf_ideology, c.polarization_cf, c.share_L_cf, c.share_R_cf
FROM cells c LEFT JOIN baseline b ON b.county_fips = c.county_fips

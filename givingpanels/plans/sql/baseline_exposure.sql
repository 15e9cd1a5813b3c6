-- Mean 2008-2009 low-income uninsured share per county.
WITH hnames AS (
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
)
SELECT * FROM baseline

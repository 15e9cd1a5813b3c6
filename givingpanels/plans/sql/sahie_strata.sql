-- Typed stratum rows of the estimate files: header found by content, fields aligned by name.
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
  SELECT file_name, line_no, TRY_CAST(regexp_extract(file_name, '([0-9]{4})', 1) AS INTEGER) AS year,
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
)
SELECT file_name, line_no, year, version, statefips, countyfips, geocat, agecat, racecat, sexcat, iprcat, nipr, nui, nic, pctui
FROM fields

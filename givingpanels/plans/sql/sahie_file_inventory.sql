-- Per estimate file: header position found by content, and preamble, data and other line counts.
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
  SELECT l.file_name,
         coalesce(len(string_split(regexp_replace(l.line, '"[^"]*"', 'q', 'g'), ',')) = len(h.names)
                  AND regexp_full_match(trim(string_split(regexp_replace(l.line, '"[^"]*"', 'q', 'g'), ',')[list_position(h.names, 'geocat')], ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+'),
                  false) AS is_data
  FROM sahie_lines l JOIN h ON l.file_name = h.file_name AND l.line_no > h.header_line
),
counts AS (
  SELECT file_name, count(*) FILTER (WHERE is_data) AS data_lines, count(*) FILTER (WHERE NOT is_data) AS other_lines
  FROM body GROUP BY file_name
),
files AS (SELECT DISTINCT file_name FROM sahie_lines)
SELECT f.file_name, TRY_CAST(regexp_extract(f.file_name, '([0-9]{4})', 1) AS INTEGER) AS year,
       CAST(h.header_line AS INTEGER) AS header_line, CAST(h.header_line - 1 AS INTEGER) AS preamble_lines,
       coalesce(c.data_lines, 0) AS data_lines, coalesce(c.other_lines, 0) AS other_lines,
       coalesce(list_contains(h.names, 'version'), false) AS has_version,
       array_to_string(h.names, ',') AS columns
FROM files f LEFT JOIN h ON h.file_name = f.file_name LEFT JOIN counts c ON c.file_name = f.file_name

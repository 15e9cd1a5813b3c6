-- uses: physician_classification, crosswalk_clean
-- Per county and cycle, physicians' share of all individual donors' allocated positive dollars.
WITH ind AS (
  SELECT c.matrix_row, p.is_physician,
         lpad(substr(CASE WHEN length(z) = 8 AND st IN ('CT', 'MA', 'ME', 'NH', 'NJ', 'PR', 'RI', 'VT')
                          THEN '0' || z ELSE z END, 1, 5), 5, '0') AS zip5
  FROM (SELECT *, nullif(regexp_replace(most_recent_contributor_zipcode, '[^0-9]', '', 'g'), '') AS z,
               upper(regexp_replace(most_recent_contributor_state, '\s', '', 'g')) AS st FROM contributors) c
  JOIN physician_classification p ON p.matrix_row = c.matrix_row
  WHERE c.contributor_type = 'I'
),
cells AS (
  SELECT m.matrix_row, r.cycle, m.amount
  FROM matrix_cells m JOIN recipient_cycles r ON r.matrix_col = m.matrix_col
  WHERE m.amount > 0 AND r.cycle BETWEEN 1980 AND 2024
),
alloc AS (
  SELECT x.county_fips, cl.cycle, cl.amount * x.county_assignment_weight AS dollars, i.is_physician
  FROM cells cl JOIN ind i ON i.matrix_row = cl.matrix_row JOIN crosswalk_clean x ON x.zip5 = i.zip5
)
SELECT county_fips, cycle, sum(dollars) AS all_amount,
       coalesce(sum(dollars) FILTER (WHERE is_physician), 0) AS phys_amount,
       coalesce(sum(dollars) FILTER (WHERE is_physician), 0) / nullif(sum(dollars), 0) AS phys_share
FROM alloc GROUP BY county_fips, cycle

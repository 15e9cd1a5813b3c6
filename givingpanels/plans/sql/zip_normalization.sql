-- Five-digit ZIP: digits only, a lost leading zero restored for 8-digit
-- values in zero-led states, first five digits, left-padded.
WITH d AS (
  SELECT matrix_row,
         nullif(regexp_replace(most_recent_contributor_zipcode, '[^0-9]', '', 'g'), '') AS z,
         upper(regexp_replace(most_recent_contributor_state, '\s', '', 'g')) AS st
  FROM contributors
)
SELECT matrix_row,
       lpad(substr(CASE WHEN length(z) = 8 AND st IN ('CT', 'MA', 'ME', 'NH', 'NJ', 'PR', 'RI', 'VT')
                        THEN '0' || z ELSE z END, 1, 5), 5, '0') AS zip5
FROM d

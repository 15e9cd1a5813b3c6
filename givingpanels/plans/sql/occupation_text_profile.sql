-- uses: physician_classification
-- Distinct normalized occupations of individual contributors, with counts and the rule's verdict.
SELECT lower(trim(coalesce(c.most_recent_contributor_occupation, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS occ,
       count(*) AS n_rows, count(DISTINCT c.cid) AS n_donors, bool_or(p.is_physician) AS is_physician
FROM contributors c JOIN physician_classification p ON p.matrix_row = c.matrix_row
WHERE c.contributor_type = 'I'
GROUP BY 1

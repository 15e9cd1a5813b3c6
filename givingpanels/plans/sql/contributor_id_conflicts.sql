-- uses: physician_classification
-- Donor ids on two or more contributor rows, with how their metadata differ.
WITH agg AS (
  SELECT cid, count(*) AS n_rows, count(DISTINCT most_recent_contributor_zipcode) AS n_zips,
         count(DISTINCT most_recent_contributor_occupation) AS n_occupations, min(matrix_row) AS first_row
  FROM contributors WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) >= 2
),
ph AS (
  SELECT cid, bool_or(is_physician) AS any_physician
  FROM physician_classification WHERE cid IS NOT NULL GROUP BY cid
)
SELECT a.cid, a.n_rows, a.n_zips, a.n_occupations, coalesce(p.any_physician, false) AS any_physician,
       a.first_row
FROM agg a LEFT JOIN ph p ON p.cid = a.cid

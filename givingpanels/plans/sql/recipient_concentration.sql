-- uses: occupation_contributions
-- Per cycle, the Herfindahl index and top-ten share of physician dollars across recipient columns.
WITH d AS (
  SELECT cycle, matrix_col, sum(amount) AS d
  FROM occupation_contributions WHERE amount > 0 AND cid IS NOT NULL AND cycle IS NOT NULL
  GROUP BY cycle, matrix_col
),
r AS (
  SELECT *, sum(d) OVER (PARTITION BY cycle) AS total,
         row_number() OVER (PARTITION BY cycle ORDER BY d DESC, matrix_col ASC) AS rk
  FROM d
)
SELECT cycle, count(*) AS n_recipients, any_value(total) AS total_amount,
       sum((d / total) * (d / total)) AS hhi,
       sum(d) FILTER (WHERE rk <= 10) / any_value(total) AS top10_share,
       min(matrix_col) FILTER (WHERE rk = 1) AS top_col
FROM r GROUP BY cycle

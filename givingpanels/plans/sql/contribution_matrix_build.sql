-- uses: gift_latest_filing
-- Net dollars per donor, recipient and cycle, with both sides numbered without gaps.
WITH cells AS (
  SELECT cid, rid, cycle, sum(amount) AS amount, count(*) AS n_gifts
  FROM gift_latest_filing
  WHERE cid IS NOT NULL AND rid IS NOT NULL AND amount IS NOT NULL
  GROUP BY ALL
)
SELECT dense_rank() OVER (ORDER BY cid) AS matrix_row, dense_rank() OVER (ORDER BY cycle, rid) AS matrix_col,
       cid, rid, cycle, amount, n_gifts
FROM cells

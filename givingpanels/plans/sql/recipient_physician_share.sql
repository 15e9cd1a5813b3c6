-- uses: gift_latest_filing
-- Each recipient's share of positive 2008 dollars from rostered donors.
WITH ids AS (SELECT DISTINCT cid FROM donor_roster WHERE cid IS NOT NULL),
g AS (
  SELECT l.rid, l.amount, i.cid IS NOT NULL AS phys
  FROM gift_latest_filing l LEFT JOIN ids i ON i.cid = l.cid
  WHERE l.cycle = 2008 AND l.amount > 0 AND l.rid IS NOT NULL
)
SELECT rid, coalesce(sum(amount) FILTER (WHERE phys), 0) AS phys_amount, sum(amount) AS amount,
       coalesce(sum(amount) FILTER (WHERE phys), 0) / sum(amount) AS phys_share
FROM g GROUP BY rid

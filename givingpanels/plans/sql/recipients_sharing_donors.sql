-- uses: gift_latest_filing
-- Every pair of recipients with a common rostered donor, ranked by the overlap of their donors.
WITH links AS (
  SELECT DISTINCT rid, cid FROM gift_latest_filing
  WHERE amount > 0 AND rid IS NOT NULL AND cid IN (SELECT cid FROM donor_roster WHERE cid IS NOT NULL)
),
sizes AS (SELECT rid, count(*) AS n FROM links GROUP BY rid),
pairs AS (
  SELECT a.rid, b.rid AS other_rid, count(*) AS shared
  FROM links a JOIN links b ON a.cid = b.cid AND a.rid <> b.rid GROUP BY ALL
),
ranked AS (
  SELECT p.rid, other_rid, shared, shared / (s.n + o.n - shared) AS overlap, s.n AS n_donors, o.n AS other_donors
  FROM pairs p JOIN sizes s ON s.rid = p.rid JOIN sizes o ON o.rid = other_rid
)
SELECT rid, row_number() OVER (PARTITION BY rid ORDER BY overlap DESC, shared DESC, other_rid) AS rank,
       other_rid, shared, overlap, n_donors, other_donors
FROM ranked QUALIFY rank <= 10

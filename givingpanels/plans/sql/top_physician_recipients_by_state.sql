-- uses: gift_latest_filing
-- Top five recipients of rostered donors' positive dollars per recipient state and cycle.
WITH ids AS (SELECT DISTINCT cid FROM donor_roster WHERE cid IS NOT NULL),
per AS (
  SELECT upper(trim(l.recipient_state, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS recipient_state, l.cycle, l.rid, sum(l.amount) AS phys_amount
  FROM gift_latest_filing l JOIN ids i ON i.cid = l.cid
  WHERE l.amount > 0 AND l.rid IS NOT NULL AND l.recipient_state IS NOT NULL
  GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY recipient_state, cycle ORDER BY phys_amount DESC, rid ASC) AS INTEGER) AS rank
  FROM per
)
SELECT recipient_state, cycle, rank, rid, phys_amount FROM ranked WHERE rank <= 5

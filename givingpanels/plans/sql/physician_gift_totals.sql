-- uses: gift_latest_filing
-- Per cycle and party, positive dollars and gifts from rostered donors against all donors.
WITH ids AS (SELECT DISTINCT cid FROM donor_roster WHERE cid IS NOT NULL),
g AS (
  SELECT l.cycle, l.cid, l.amount, i.cid IS NOT NULL AS phys,
         CASE WHEN regexp_full_match(trim(l.recipient_party, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(l.recipient_party, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS party_num
  FROM gift_latest_filing l LEFT JOIN ids i ON i.cid = l.cid
  WHERE l.amount > 0
),
t AS (
  SELECT cycle,
         CASE WHEN party_num = 100 THEN 'democrat' WHEN party_num = 200 THEN 'republican' ELSE 'other' END AS party,
         sum(amount) AS all_amount, count(*) AS all_gifts,
         coalesce(sum(amount) FILTER (WHERE phys), 0) AS phys_amount,
         count(*) FILTER (WHERE phys) AS phys_gifts,
         count(DISTINCT cid) FILTER (WHERE phys) AS n_phys_donors
  FROM g GROUP BY ALL
)
SELECT cycle, party, all_amount, all_gifts, phys_amount, phys_gifts,
       CASE WHEN all_amount <> 0 THEN phys_amount / all_amount END AS phys_share, n_phys_donors
FROM t

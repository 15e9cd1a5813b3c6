-- uses: gift_latest_filing
-- Weekly (Monday-start) positive dollars from rostered donors by gift date and party.
WITH ids AS (SELECT DISTINCT cid FROM donor_roster WHERE cid IS NOT NULL),
g AS (
  SELECT CAST(date_trunc('week', l.date) AS DATE) AS week_start, l.amount,
         CASE WHEN regexp_full_match(trim(l.recipient_party, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(l.recipient_party, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS party_num
  FROM gift_latest_filing l JOIN ids i ON i.cid = l.cid
  WHERE l.amount > 0 AND l.date IS NOT NULL
)
SELECT week_start,
       CASE WHEN party_num = 100 THEN 'democrat' WHEN party_num = 200 THEN 'republican' ELSE 'other' END AS party,
       sum(amount) AS amount, count(*) AS n_gifts
FROM g GROUP BY ALL

-- uses: gift_latest_filing
-- One record per recipient: of each attribute the most frequent value, the smallest on ties.
WITH g AS (SELECT rid, cycle, nullif(upper(trim(recipient_name)), '') AS a1, try_cast(trim(recipient_party) AS DOUBLE) AS a2,
                  recipient_type AS a3, recipient_state AS a4, seat AS a5,
                  CASE WHEN NOT isnan(candidate_cfscore) THEN candidate_cfscore END AS a6
           FROM gift_latest_filing WHERE rid IS NOT NULL),
m1 AS (SELECT rid, a1 AS v, row_number() OVER (PARTITION BY rid ORDER BY count(*) DESC, a1) AS r FROM g WHERE a1 IS NOT NULL GROUP BY rid, a1),
m2 AS (SELECT rid, a2 AS v, row_number() OVER (PARTITION BY rid ORDER BY count(*) DESC, a2) AS r FROM g WHERE a2 IS NOT NULL GROUP BY rid, a2),
m3 AS (SELECT rid, a3 AS v, row_number() OVER (PARTITION BY rid ORDER BY count(*) DESC, a3) AS r FROM g WHERE a3 IS NOT NULL GROUP BY rid, a3),
m4 AS (SELECT rid, a4 AS v, row_number() OVER (PARTITION BY rid ORDER BY count(*) DESC, a4) AS r FROM g WHERE a4 IS NOT NULL GROUP BY rid, a4),
m5 AS (SELECT rid, a5 AS v, row_number() OVER (PARTITION BY rid ORDER BY count(*) DESC, a5) AS r FROM g WHERE a5 IS NOT NULL GROUP BY rid, a5),
m6 AS (SELECT rid, a6 AS v, row_number() OVER (PARTITION BY rid ORDER BY count(*) DESC, a6) AS r FROM g WHERE a6 IS NOT NULL GROUP BY rid, a6),
t AS (SELECT rid, count(*) AS n_gifts, min(cycle) AS first_cycle, max(cycle) AS last_cycle,
             (count(DISTINCT a1) > 1)::INT + (count(DISTINCT a2) > 1)::INT + (count(DISTINCT a3) > 1)::INT
             + (count(DISTINCT a4) > 1)::INT + (count(DISTINCT a5) > 1)::INT + (count(DISTINCT a6) > 1)::INT AS n_disputed
      FROM g GROUP BY rid)
SELECT t.rid, m1.v AS recipient_name, m2.v AS recipient_party_num, m3.v AS recipient_type, m4.v AS recipient_state,
       m5.v AS seat, m6.v AS candidate_cfscore, n_gifts, first_cycle, last_cycle, n_disputed
FROM t LEFT JOIN m1 ON m1.rid = t.rid AND m1.r = 1 LEFT JOIN m2 ON m2.rid = t.rid AND m2.r = 1
LEFT JOIN m3 ON m3.rid = t.rid AND m3.r = 1 LEFT JOIN m4 ON m4.rid = t.rid AND m4.r = 1
LEFT JOIN m5 ON m5.rid = t.rid AND m5.r = 1 LEFT JOIN m6 ON m6.rid = t.rid AND m6.r = 1

-- uses: physician_classification
-- Donors flagged by the occupation rule against roster membership.
WITH donors AS (
  SELECT cid, bool_or(is_physician) AS by_rule FROM physician_classification WHERE cid IS NOT NULL GROUP BY cid
),
roster AS (SELECT DISTINCT cid FROM donor_roster WHERE cid IS NOT NULL),
tagged AS (
  SELECT d.by_rule, r.cid IS NOT NULL AS by_roster FROM donors d LEFT JOIN roster r ON r.cid = d.cid
  UNION ALL
  SELECT CAST(NULL AS BOOLEAN), true FROM roster r WHERE r.cid NOT IN (SELECT cid FROM donors)
)
SELECT by_rule, by_roster, count(*) AS n_donors FROM tagged GROUP BY by_rule, by_roster

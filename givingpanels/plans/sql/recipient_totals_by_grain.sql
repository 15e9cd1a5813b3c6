-- uses: gift_latest_filing
-- Positive 2008 dollars per recipient at the rid, attribute and full grains.
WITH g AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(recipient_party, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(recipient_party, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS recipient_party_num
  FROM gift_latest_filing WHERE cycle = 2008 AND amount > 0
)
SELECT 'rid' AS grain, rid, CAST(NULL AS DOUBLE) AS recipient_party_num, CAST(NULL AS VARCHAR) AS recipient_type,
       CAST(NULL AS VARCHAR) AS recipient_state, CAST(NULL AS VARCHAR) AS seat, CAST(NULL AS DOUBLE) AS candidate_cfscore,
       CAST(NULL AS VARCHAR) AS recipient_name, CAST(NULL AS VARCHAR) AS election_type,
       sum(amount) AS amount, count(*) AS n_gifts
FROM g WHERE rid IS NOT NULL GROUP BY rid
UNION ALL
SELECT 'attributes', rid, recipient_party_num, recipient_type, recipient_state, seat, candidate_cfscore,
       NULL, NULL, sum(amount), count(*)
FROM g
WHERE rid IS NOT NULL AND recipient_party_num IS NOT NULL AND recipient_type IS NOT NULL
  AND recipient_state IS NOT NULL AND seat IS NOT NULL AND candidate_cfscore IS NOT NULL
GROUP BY rid, recipient_party_num, recipient_type, recipient_state, seat, candidate_cfscore
UNION ALL
SELECT 'full', rid, recipient_party_num, recipient_type, recipient_state, seat, candidate_cfscore,
       recipient_name, election_type, sum(amount), count(*)
FROM g
WHERE rid IS NOT NULL AND recipient_party_num IS NOT NULL AND recipient_type IS NOT NULL
  AND recipient_state IS NOT NULL AND seat IS NOT NULL AND candidate_cfscore IS NOT NULL
  AND recipient_name IS NOT NULL AND election_type IS NOT NULL
GROUP BY rid, recipient_party_num, recipient_type, recipient_state, seat, candidate_cfscore,
         recipient_name, election_type

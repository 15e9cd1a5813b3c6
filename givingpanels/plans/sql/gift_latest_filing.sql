-- Latest filing per transaction id: the greatest filed_at, then the largest amount (NULL last);
-- filings tied on both are settled by the remaining columns in table order, NULL lowest.
WITH ranked AS (
  SELECT *,
         count(*) OVER (PARTITION BY transaction_id) AS n_versions,
         row_number() OVER (PARTITION BY transaction_id
                            ORDER BY filed_at DESC NULLS LAST, amount DESC NULLS LAST,
                                     cycle DESC NULLS LAST,
                                     date DESC NULLS LAST,
                                     contributor_cid DESC NULLS LAST,
                                     contributor_type DESC NULLS LAST,
                                     contributor_occupation DESC NULLS LAST,
                                     contributor_zipcode DESC NULLS LAST,
                                     contributor_state DESC NULLS LAST,
                                     recipient_rid DESC NULLS LAST,
                                     recipient_name DESC NULLS LAST,
                                     recipient_party DESC NULLS LAST,
                                     recipient_type DESC NULLS LAST,
                                     recipient_state DESC NULLS LAST,
                                     seat DESC NULLS LAST,
                                     election_type DESC NULLS LAST,
                                     candidate_cfscore DESC NULLS LAST) AS rn
  FROM itemized_gifts
)
SELECT transaction_id, cycle, date, filed_at, amount, contributor_cid AS cid, contributor_type,
       contributor_occupation, contributor_zipcode, contributor_state, recipient_rid AS rid,
       recipient_name, recipient_party, recipient_type, recipient_state, seat, election_type,
       candidate_cfscore, n_versions
FROM ranked WHERE rn = 1

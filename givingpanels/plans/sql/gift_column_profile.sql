-- Per recipient id (NULL its own group), the non-null count of every other gift column.
WITH g AS (
  SELECT recipient_rid AS rid, count(*) AS rows,
         count(transaction_id) AS "transaction_id",
         count(cycle) AS "cycle",
         count(date) AS "date",
         count(filed_at) AS "filed_at",
         count(amount) AS "amount",
         count(contributor_cid) AS "contributor_cid",
         count(contributor_type) AS "contributor_type",
         count(contributor_occupation) AS "contributor_occupation",
         count(contributor_zipcode) AS "contributor_zipcode",
         count(contributor_state) AS "contributor_state",
         count(recipient_name) AS "recipient_name",
         count(recipient_party) AS "recipient_party",
         count(recipient_type) AS "recipient_type",
         count(recipient_state) AS "recipient_state",
         count(seat) AS "seat",
         count(election_type) AS "election_type",
         count(candidate_cfscore) AS "candidate_cfscore"
  FROM itemized_gifts GROUP BY recipient_rid
)
SELECT rid, "column", non_null, rows FROM (
  UNPIVOT g ON "transaction_id", "cycle", "date", "filed_at", "amount", "contributor_cid", "contributor_type", "contributor_occupation", "contributor_zipcode", "contributor_state", "recipient_name", "recipient_party", "recipient_type", "recipient_state", "seat", "election_type", "candidate_cfscore"
  INTO NAME "column" VALUE non_null
)

-- Each gift filing with its first failing check; valid when none fails.
WITH checked AS (
  SELECT transaction_id, filed_at, amount,
         CASE WHEN amount IS NULL THEN 'amount_missing'
              WHEN amount <= 0 THEN 'amount_not_positive'
              WHEN recipient_rid IS NULL OR trim(recipient_rid, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 'recipient_missing'
              WHEN contributor_cid IS NULL THEN 'donor_missing'
              WHEN date IS NULL THEN 'date_missing'
              WHEN date < make_date(cycle - 1, 1, 1) OR date > make_date(cycle, 12, 31) THEN 'date_outside_cycle'
              WHEN filed_at < CAST(date AS TIMESTAMP) THEN 'filed_before_gift'
         END AS reason
  FROM itemized_gifts
)
SELECT transaction_id, filed_at, amount, reason IS NULL AS valid, reason FROM checked

-- uses: gift_latest_filing, recipient_physician_share, recipient_totals_by_grain
-- Physician shares with every attribute combination of the recipient.
WITH attrs AS (
  SELECT DISTINCT rid, recipient_party_num, recipient_type, recipient_state, seat, candidate_cfscore
  FROM recipient_totals_by_grain WHERE grain = 'attributes'
)
SELECT s.rid, s.phys_amount, s.amount, s.phys_share, a.recipient_party_num, a.recipient_type,
       a.recipient_state, a.seat, a.candidate_cfscore
FROM recipient_physician_share s LEFT JOIN attrs a ON a.rid = s.rid
WHERE a.recipient_party_num IS NOT NULL OR a.recipient_state IS NOT NULL OR a.seat IS NOT NULL
   OR a.candidate_cfscore IS NOT NULL

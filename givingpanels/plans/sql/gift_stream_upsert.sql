-- uses: gift_latest_filing
-- Final state of the streamed current-gifts table: the latest filing per transaction id.
SELECT transaction_id, filed_at, amount, cid, rid, cycle, n_versions FROM gift_latest_filing

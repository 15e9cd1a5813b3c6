-- uses: gift_latest_filing
-- Final running totals per recipient and cycle over the latest version of each gift.
SELECT rid, cycle, sum(amount) AS amount, count(*) AS n_gifts, count(DISTINCT cid) AS n_donors
FROM gift_latest_filing WHERE amount > 0 AND rid IS NOT NULL
GROUP BY rid, cycle

-- uses: gift_latest_filing, recipient_physician_share
-- Thirty equal-width bins of recipients' physician shares over the observed range.
WITH v AS (SELECT phys_share AS x FROM recipient_physician_share WHERE phys_share IS NOT NULL),
b AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v
),
c AS (
  SELECT least(greatest(CAST(floor((v.x - b.lo) / ((b.hi - b.lo) / 30.0)) AS INTEGER) + 1, 1), 30) AS bin,
         count(*) AS n
  FROM v CROSS JOIN b GROUP BY 1
),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT g.bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 30) AS bin_lo, b.lo + g.bin * ((b.hi - b.lo) / 30) AS bin_hi,
       coalesce(c.n, 0) AS count
FROM grid g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin

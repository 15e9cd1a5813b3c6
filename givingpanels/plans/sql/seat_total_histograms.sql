-- uses: gift_latest_filing, recipient_totals_by_grain
-- Per office seat, fifty equal-width bins of recipients' total dollars over the seat's own range, as shares.
WITH v AS (
  SELECT seat, amount AS x FROM recipient_totals_by_grain
  WHERE grain = 'attributes' AND amount IS NOT NULL
    AND (seat LIKE '%federal%' OR (seat LIKE '%state%' AND seat NOT LIKE '%committee%'))
),
b AS (
  SELECT seat, count(*) AS n,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY seat
),
c AS (
  SELECT v.seat, least(greatest(CAST(floor((v.x - b.lo) / ((b.hi - b.lo) / 50.0)) AS INTEGER) + 1, 1), 50) AS bin,
         count(*) AS cnt
  FROM v JOIN b ON b.seat = v.seat GROUP BY 1, 2
),
grid AS (SELECT b.*, CAST(r.range AS INTEGER) AS bin FROM b CROSS JOIN range(1, 51) r)
SELECT g.seat, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 50) AS bin_lo, g.lo + g.bin * ((g.hi - g.lo) / 50) AS bin_hi,
       coalesce(c.cnt, 0) AS count, coalesce(c.cnt, 0) / g.n AS share, g.n
FROM grid g LEFT JOIN c ON c.seat = g.seat AND c.bin = g.bin

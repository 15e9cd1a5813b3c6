-- uses: gift_latest_filing, recipient_physician_share, recipient_totals_by_grain, recipient_share_attributes
-- Thirty-bin histograms of physician shares per office level and candidate-or-committee facet.
WITH lv AS (SELECT * FROM (VALUES ('federal'), ('state'), ('local')) t(level)),
v AS (
  SELECT lv.level, CASE WHEN a.recipient_type = 'CAND' THEN 'CAND' ELSE 'COMM' END AS kind, a.phys_share AS x
  FROM recipient_share_attributes a JOIN lv ON a.seat LIKE '%' || lv.level || '%'
  WHERE a.phys_share IS NOT NULL
),
b AS (
  SELECT level, kind, count(*) AS n,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY level, kind
),
c AS (
  SELECT v.level, v.kind,
         least(greatest(CAST(floor((v.x - b.lo) / ((b.hi - b.lo) / 30.0)) AS INTEGER) + 1, 1), 30) AS bin,
         count(*) AS cnt
  FROM v JOIN b ON b.level = v.level AND b.kind = v.kind GROUP BY 1, 2, 3
),
grid AS (SELECT b.*, CAST(r.range AS INTEGER) AS bin FROM b CROSS JOIN range(1, 31) r)
SELECT g.level, g.kind, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 30) AS bin_lo,
       g.lo + g.bin * ((g.hi - g.lo) / 30) AS bin_hi, coalesce(c.cnt, 0) AS count, g.n
FROM grid g LEFT JOIN c ON c.level = g.level AND c.kind = g.kind AND c.bin = g.bin

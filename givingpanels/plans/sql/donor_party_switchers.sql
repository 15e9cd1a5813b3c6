-- uses: donor_cycle_measures
-- Sign changes of a donor's tilt between consecutive cycles with a known tilt.
WITH t AS (
  SELECT cid, cycle, tilt,
         lag(cycle) OVER (PARTITION BY cid ORDER BY cycle) AS prev_cycle,
         lag(tilt) OVER (PARTITION BY cid ORDER BY cycle) AS prev_tilt
  FROM donor_cycle_measures WHERE tilt IS NOT NULL
)
SELECT cid, prev_cycle, cycle, prev_tilt, tilt,
       CASE WHEN tilt > 0 THEN 'to_republican' ELSE 'to_democrat' END AS direction
FROM t WHERE (prev_tilt < 0 AND tilt > 0) OR (prev_tilt > 0 AND tilt < 0)

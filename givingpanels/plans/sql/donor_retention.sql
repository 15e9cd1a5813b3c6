-- uses: donor_cycle_measures
-- Entry-cycle cohorts and the share of each still giving in every later cycle.
WITH dc AS (SELECT DISTINCT cid, cycle FROM donor_cycle_measures WHERE cid IS NOT NULL AND cycle IS NOT NULL),
entry AS (SELECT cid, min(cycle) AS entry_cycle FROM dc GROUP BY cid),
size AS (SELECT entry_cycle, count(*) AS cohort_size FROM entry GROUP BY entry_cycle)
SELECT e.entry_cycle, dc.cycle, any_value(s.cohort_size) AS cohort_size, count(*) AS active,
       count(*) / any_value(s.cohort_size) AS retention
FROM dc JOIN entry e ON e.cid = dc.cid JOIN size s ON s.entry_cycle = e.entry_cycle
GROUP BY e.entry_cycle, dc.cycle

-- uses: donor_cycle_measures
-- Donors with a physician gift at or before 2008 and at or before 1996, with their first cycle.
WITH first AS (SELECT cid, min(cycle) AS first_cycle FROM donor_cycle_measures WHERE cid IS NOT NULL GROUP BY cid)
SELECT 'incumbents_<=_2008' AS cohort, cid, first_cycle FROM first WHERE first_cycle <= 2008
UNION ALL
SELECT 'incumbents_<=_1996', cid, first_cycle FROM first WHERE first_cycle <= 1996

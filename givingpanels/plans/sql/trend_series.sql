-- uses: cohort_trends
-- The two-pole index of the 2008 incumbent cohort as a cycle-ordered series.
SELECT cycle, mean, ci_lo, ci_hi FROM cohort_trends
WHERE measure = 'Pi' AND cohort = 'incumbents_<=_2008'
ORDER BY cycle

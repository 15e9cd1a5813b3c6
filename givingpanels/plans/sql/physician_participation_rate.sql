-- uses: donor_county_allocation
-- Donors and dollars per surveyed physician, by state and cycle.
WITH cycles AS (SELECT DISTINCT YEAR AS cycle FROM acs_persons WHERE YEAR % 2 = 0),
d AS (SELECT state_fips, cycle, count(DISTINCT cid) AS n_donors, sum(total_amount) AS total_amount
      FROM donor_county_allocation WHERE state_fips IS NOT NULL AND cycle IN (SELECT cycle FROM cycles) GROUP BY ALL),
p AS (SELECT STATEFIP AS state_fips, YEAR AS cycle, count(*) AS n_persons, sum(PERWT) AS n_physicians
      FROM acs_persons WHERE YEAR % 2 = 0 AND STATEFIP IS NOT NULL AND regexp_matches(trim(OCCSOC), '^(29106|29121|29122|29124)') GROUP BY ALL)
SELECT state_fips, cycle, coalesce(n_donors, 0) AS n_donors, coalesce(total_amount, 0.0) AS total_amount,
       coalesce(n_persons, 0) AS n_persons, coalesce(n_physicians, 0.0) AS n_physicians,
       coalesce(n_donors, 0) / nullif(coalesce(n_physicians, 0.0), 0) AS participation,
       coalesce(total_amount, 0.0) / nullif(coalesce(n_physicians, 0.0), 0) AS dollars_per_physician
FROM d FULL JOIN p USING (state_fips, cycle)

-- Weighted county x year adult shares from person records (identified counties only).
WITH a AS (SELECT * FROM acs_persons WHERE AGE >= 18 AND COUNTYFIP IS NOT NULL AND COUNTYFIP <> 0)
SELECT YEAR, STATEFIP, COUNTYFIP, lpad(CAST(STATEFIP AS VARCHAR), 2, '0') || lpad(CAST(COUNTYFIP AS VARCHAR), 3, '0') AS county_id,
       sum(PERWT) AS adult_pop,
       coalesce(sum(PERWT) FILTER (WHERE HCOVANY = 1), 0) / nullif(sum(PERWT), 0) AS uninsured_rate,
       coalesce(sum(PERWT) FILTER (WHERE HCOVANY = 1 AND AGE BETWEEN 19 AND 64 AND POVERTY = 1 AND HINSCARE = 1 AND HINSCAID = 1), 0) / nullif(sum(PERWT), 0) AS restricted_exposure_rate,
       coalesce(sum(PERWT) FILTER (WHERE AGE BETWEEN 18 AND 25), 0) / nullif(sum(PERWT), 0) AS share_18_25,
       coalesce(sum(PERWT) FILTER (WHERE AGE BETWEEN 26 AND 55), 0) / nullif(sum(PERWT), 0) AS share_26_55,
       coalesce(sum(PERWT) FILTER (WHERE AGE >= 56), 0) / nullif(sum(PERWT), 0) AS share_56_plus,
       coalesce(sum(PERWT) FILTER (WHERE EDUC < 3), 0) / nullif(sum(PERWT), 0) AS pct_lt_hs,
       coalesce(sum(PERWT) FILTER (WHERE EDUC BETWEEN 3 AND 6), 0) / nullif(sum(PERWT), 0) AS pct_hs,
       coalesce(sum(PERWT) FILTER (WHERE EDUC >= 7 AND EDUC <> 99), 0) / nullif(sum(PERWT), 0) AS pct_college,
       coalesce(sum(PERWT) FILTER (WHERE RACE = 2), 0) / nullif(sum(PERWT), 0) AS pct_black,
       coalesce(sum(PERWT) FILTER (WHERE RACE = 1), 0) / nullif(sum(PERWT), 0) AS pct_white,
       coalesce(sum(PERWT) FILTER (WHERE HINSCAID = 2), 0) / nullif(sum(PERWT), 0) AS pct_medicaid,
       coalesce(sum(PERWT) FILTER (WHERE HCOVPUB = 2), 0) / nullif(sum(PERWT), 0) AS pct_public_cov,
       coalesce(sum(PERWT) FILTER (WHERE HCOVPRIV = 2), 0) / nullif(sum(PERWT), 0) AS pct_private_cov,
       coalesce(sum(PERWT) FILTER (WHERE POVERTY = 1), 0) / nullif(sum(PERWT), 0) AS pct_poverty,
       coalesce(sum(PERWT) FILTER (WHERE IND1990 IN (812, 820, 821, 822, 830, 831, 832, 840)), 0) / nullif(sum(PERWT), 0) AS pct_in_healthcare_industry
FROM a GROUP BY YEAR, STATEFIP, COUNTYFIP

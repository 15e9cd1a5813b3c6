-- Weighted state x year adult coverage shares over all adults, identified county or not.
SELECT YEAR, STATEFIP, sum(PERWT) AS adult_pop,
       coalesce(sum(PERWT) FILTER (WHERE HCOVANY = 1), 0) / nullif(sum(PERWT), 0) AS uninsured_rate,
       coalesce(sum(PERWT) FILTER (WHERE HINSCAID = 2), 0) / nullif(sum(PERWT), 0) AS pct_medicaid,
       coalesce(sum(PERWT) FILTER (WHERE HCOVPUB = 2), 0) / nullif(sum(PERWT), 0) AS pct_public_cov,
       coalesce(sum(PERWT) FILTER (WHERE HCOVPRIV = 2), 0) / nullif(sum(PERWT), 0) AS pct_private_cov,
       coalesce(sum(PERWT) FILTER (WHERE COUNTYFIP IS NOT NULL AND COUNTYFIP <> 0), 0) / nullif(sum(PERWT), 0) AS identified_share
FROM acs_persons WHERE AGE >= 18 GROUP BY YEAR, STATEFIP

-- Per survey year: person rows, households, weight, identified-county share and counties.
SELECT YEAR, count(*) AS n_persons, count(DISTINCT SERIAL) AS n_households, sum(PERWT) AS total_weight,
       coalesce(sum(PERWT) FILTER (WHERE COUNTYFIP IS NOT NULL AND COUNTYFIP <> 0), 0) / nullif(sum(PERWT), 0) AS identified_weight_share,
       count(DISTINCT (STATEFIP, COUNTYFIP)) FILTER (WHERE COUNTYFIP IS NOT NULL AND COUNTYFIP <> 0) AS n_counties,
       count(*) FILTER (WHERE AGE >= 18) AS n_adults
FROM acs_persons GROUP BY YEAR

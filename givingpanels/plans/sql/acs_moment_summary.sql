-- uses: acs_county_shares
-- Mean, SD, min, max and N of the survey panel's covariates and outcomes, one labelled row each.
SELECT 1 AS position, '% 18-25' AS variable, avg(share_18_25) AS mean, stddev_samp(share_18_25) AS sd, min(share_18_25) AS min, max(share_18_25) AS max, count(share_18_25) AS n FROM acs_county_shares
UNION ALL
SELECT 2 AS position, '% 26-55' AS variable, avg(share_26_55) AS mean, stddev_samp(share_26_55) AS sd, min(share_26_55) AS min, max(share_26_55) AS max, count(share_26_55) AS n FROM acs_county_shares
UNION ALL
SELECT 3 AS position, '% < HS' AS variable, avg(pct_lt_hs) AS mean, stddev_samp(pct_lt_hs) AS sd, min(pct_lt_hs) AS min, max(pct_lt_hs) AS max, count(pct_lt_hs) AS n FROM acs_county_shares
UNION ALL
SELECT 4 AS position, '% HS' AS variable, avg(pct_hs) AS mean, stddev_samp(pct_hs) AS sd, min(pct_hs) AS min, max(pct_hs) AS max, count(pct_hs) AS n FROM acs_county_shares
UNION ALL
SELECT 5 AS position, '% Black' AS variable, avg(pct_black) AS mean, stddev_samp(pct_black) AS sd, min(pct_black) AS min, max(pct_black) AS max, count(pct_black) AS n FROM acs_county_shares
UNION ALL
SELECT 6 AS position, '% White' AS variable, avg(pct_white) AS mean, stddev_samp(pct_white) AS sd, min(pct_white) AS min, max(pct_white) AS max, count(pct_white) AS n FROM acs_county_shares
UNION ALL
SELECT 7 AS position, '% Poverty' AS variable, avg(pct_poverty) AS mean, stddev_samp(pct_poverty) AS sd, min(pct_poverty) AS min, max(pct_poverty) AS max, count(pct_poverty) AS n FROM acs_county_shares
UNION ALL
SELECT 8 AS position, '% Healthcare Industry' AS variable, avg(pct_in_healthcare_industry) AS mean, stddev_samp(pct_in_healthcare_industry) AS sd, min(pct_in_healthcare_industry) AS min, max(pct_in_healthcare_industry) AS max, count(pct_in_healthcare_industry) AS n FROM acs_county_shares
UNION ALL
SELECT 9 AS position, 'Uninsured Rate' AS variable, avg(uninsured_rate) AS mean, stddev_samp(uninsured_rate) AS sd, min(uninsured_rate) AS min, max(uninsured_rate) AS max, count(uninsured_rate) AS n FROM acs_county_shares
UNION ALL
SELECT 10 AS position, 'Restricted Exposure Rate' AS variable, avg(restricted_exposure_rate) AS mean, stddev_samp(restricted_exposure_rate) AS sd, min(restricted_exposure_rate) AS min, max(restricted_exposure_rate) AS max, count(restricted_exposure_rate) AS n FROM acs_county_shares

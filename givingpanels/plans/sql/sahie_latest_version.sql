-- uses: sahie_strata
-- One stratum row per key: updated estimates over originals, then the later line.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY year, statefips, countyfips, geocat, agecat, racecat, sexcat, iprcat
    ORDER BY CASE WHEN lower(trim(coalesce(version, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'original' THEN 1 ELSE 2 END DESC,
             line_no DESC) AS rn
  FROM sahie_strata
) WHERE rn = 1

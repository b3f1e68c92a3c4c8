WITH named AS (
  SELECT CRASH_ID, CNTY_ID, WTHR_COND_ID,
    CASE WHEN regexp_full_match(CRASH_DATE, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN year(try_strptime(CRASH_DATE, '%m/%d/%Y'))::INT END AS year,
    CRASH_ID IN (SELECT CRASH_ID FROM primary_person WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND CRASH_ID IS NOT NULL) AS fatal
  FROM crashes WHERE CRASH_ID IS NOT NULL)
SELECT CNTY_ID, year, WTHR_COND_ID,
  grouping(CNTY_ID) = 1 AS all_counties, grouping(year) = 1 AS all_years, grouping(WTHR_COND_ID) = 1 AS all_weather,
  count(DISTINCT CRASH_ID) AS crashes, count(DISTINCT CRASH_ID) FILTER (fatal) AS fatal_crashes
FROM named GROUP BY CUBE (CNTY_ID, year, WTHR_COND_ID)

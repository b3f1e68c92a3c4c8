WITH dated AS (
  SELECT DISTINCT CRASH_ID FROM crashes
  WHERE CRASH_ID IS NOT NULL AND regexp_full_match(CRASH_DATE, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(CRASH_DATE, '%m/%d/%Y') IS NOT NULL),
found AS (
  SELECT 'primary_person' AS table_name, CRASH_ID, [DEATH_CNT, PRSN_AGE] AS numbers, NULL AS day FROM primary_person
  UNION ALL SELECT 'units', CRASH_ID, [VEH_MOD_YEAR], NULL FROM units
  UNION ALL SELECT 'charges', CRASH_ID, [], NULL FROM charges
  UNION ALL SELECT 'damages', CRASH_ID, [], NULL FROM damages
  UNION ALL SELECT 'crashes', CRASH_ID, [CRASH_SPEED_LIMIT, split_part(LATITUDE, '.', 1), split_part(LONGITUDE, '.', 1)], CRASH_DATE FROM crashes)
SELECT table_name, count(*) AS rows_read, count(d.CRASH_ID) AS rows_stored,
  count(*) FILTER (f.CRASH_ID IS NULL) AS no_crash_id,
  count(*) FILTER (f.CRASH_ID IS NOT NULL AND d.CRASH_ID IS NULL) AS no_crash_date,
  coalesce(sum(len(list_filter(numbers, lambda n: n IS NOT NULL AND NOT regexp_full_match(n, ' *[+-]?[0-9]+ *')))
    + CASE WHEN day IS NOT NULL AND NOT coalesce(regexp_full_match(day, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(day, '%m/%d/%Y') IS NOT NULL, false) THEN 1 ELSE 0 END)
    FILTER (d.CRASH_ID IS NOT NULL), 0)::BIGINT AS blanked_values
FROM found f LEFT JOIN dated d ON f.CRASH_ID = d.CRASH_ID
GROUP BY table_name

WITH times AS (
  SELECT CRASH_ID, CASE WHEN regexp_full_match(CRASH_TIME, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN split_part(CRASH_TIME, ':', 1)::INT END AS hour
  FROM crashes WHERE CRASH_ID IS NOT NULL),
hours AS (SELECT DISTINCT CRASH_ID, hour FROM times WHERE hour IS NOT NULL
  UNION ALL SELECT CRASH_ID, NULL FROM times GROUP BY CRASH_ID HAVING count(hour) = 0),
worst AS (
  SELECT CRASH_ID, min(list_position(['KILLED', 'INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY', 'NOT INJURED'], PRSN_INJRY_SEV_ID)) AS rank
  FROM primary_person
  WHERE PRSN_INJRY_SEV_ID IN ('KILLED', 'INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY', 'NOT INJURED')
  GROUP BY CRASH_ID)
SELECT hour, ['KILLED', 'INCAPACITATING INJURY', 'NON-INCAPACITATING INJURY', 'POSSIBLE INJURY', 'NOT INJURED'][rank] AS worst_injury, count(*) AS crashes
FROM hours LEFT JOIN worst USING (CRASH_ID)
GROUP BY ALL

WITH valid AS (
  SELECT CRASH_ID, LATITUDE::DOUBLE + 0.0 AS lat, LONGITUDE::DOUBLE + 0.0 AS lon,
    epoch(try_strptime(CRASH_DATE, '%m/%d/%Y'))::BIGINT // 60 + split_part(CRASH_TIME, ':', 1)::INT * 60 + split_part(CRASH_TIME, ':', 2)::INT AS minute
  FROM crashes
  WHERE regexp_full_match(CRASH_DATE, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND regexp_full_match(CRASH_TIME, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
    AND regexp_full_match(LATITUDE, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(LONGITUDE, '[+-]?[0-9]+(\.[0-9]+)?')),
scenes AS (
  SELECT CRASH_ID, any_value(lat) AS lat, any_value(lon) AS lon, any_value(minute) AS minute
  FROM valid
  WHERE CRASH_ID IS NOT NULL AND minute IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0)
  GROUP BY CRASH_ID HAVING count(DISTINCT (lat, lon, minute)) = 1),
hours AS (SELECT *, minute // 60 AS hour FROM scenes UNION ALL SELECT *, minute // 60 + 1 FROM scenes)
SELECT l.CRASH_ID,
  arg_min(e.CRASH_ID, (l.minute - e.minute, e.CRASH_ID)) AS earlier_id,
  min(l.minute - e.minute) AS minutes_after
FROM scenes l JOIN hours e ON l.minute // 60 = e.hour
WHERE l.minute - e.minute BETWEEN 1 AND 60
  AND 2 * 6371008.8 * asin(sqrt(pow(sin(radians(e.lat - l.lat) / 2), 2)
    + cos(radians(l.lat)) * cos(radians(e.lat)) * pow(sin(radians(e.lon - l.lon) / 2), 2))) <= 1000
GROUP BY l.CRASH_ID

WITH dated AS (
  SELECT DISTINCT CRASH_ID, CNTY_ID, date_trunc('month', try_strptime(CRASH_DATE, '%m/%d/%Y'))::DATE AS month
  FROM crashes
  WHERE CRASH_ID IS NOT NULL AND regexp_full_match(CRASH_DATE, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(CRASH_DATE, '%m/%d/%Y') IS NOT NULL),
counts AS (
  SELECT CNTY_ID, month, count(*) AS crashes,
    count(*) FILTER (CRASH_ID IN (SELECT CRASH_ID FROM primary_person WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND CRASH_ID IS NOT NULL)) AS fatal_crashes
  FROM dated GROUP BY ALL),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM dated),
filled AS (
  SELECT n.CNTY_ID, m.month, coalesce(c.crashes, 0) AS crashes, coalesce(c.fatal_crashes, 0) AS fatal_crashes
  FROM (SELECT DISTINCT CNTY_ID FROM dated) n CROSS JOIN months m
  LEFT JOIN counts c ON c.CNTY_ID IS NOT DISTINCT FROM n.CNTY_ID AND c.month = m.month)
SELECT *,
  CASE WHEN row_number() OVER w >= 12 THEN sum(crashes) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END AS crashes_12m,
  crashes - lag(crashes, 12) OVER w AS change_12m
FROM filled WINDOW w AS (PARTITION BY CNTY_ID ORDER BY month)

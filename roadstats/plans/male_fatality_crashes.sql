-- Crashes whose male person rows sum to more than 2 deaths.
WITH d AS (
  SELECT CRASH_ID, sum(TRY_CAST(regexp_extract(DEATH_CNT, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)) AS deaths
  FROM primary_person WHERE CRASH_ID IS NOT NULL AND PRSN_GNDR_ID = 'MALE' GROUP BY CRASH_ID
)
SELECT CAST(count(*) AS BIGINT) AS cnt FROM d WHERE deaths > 2

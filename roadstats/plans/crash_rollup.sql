-- Per crash id in any table: rows per table and integer death counts summed.
WITH ids AS (
  SELECT CRASH_ID FROM primary_person UNION SELECT CRASH_ID FROM units
  UNION SELECT CRASH_ID FROM charges UNION SELECT CRASH_ID FROM damages
), p AS (
  SELECT CRASH_ID, count(*) AS n,
         sum(TRY_CAST(regexp_extract(DEATH_CNT, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)) AS deaths
  FROM primary_person GROUP BY CRASH_ID
), u AS (SELECT CRASH_ID, count(*) AS n FROM units GROUP BY CRASH_ID),
c AS (SELECT CRASH_ID, count(*) AS n FROM charges GROUP BY CRASH_ID),
d AS (SELECT CRASH_ID, count(*) AS n FROM damages GROUP BY CRASH_ID)
SELECT ids.CRASH_ID,
       CAST(coalesce(p.n, 0) AS BIGINT) AS persons, CAST(coalesce(u.n, 0) AS BIGINT) AS units,
       CAST(coalesce(c.n, 0) AS BIGINT) AS charges, CAST(coalesce(d.n, 0) AS BIGINT) AS damages,
       CAST(coalesce(p.deaths, 0) AS BIGINT) AS deaths
FROM ids LEFT JOIN p ON p.CRASH_ID = ids.CRASH_ID LEFT JOIN u ON u.CRASH_ID = ids.CRASH_ID
     LEFT JOIN c ON c.CRASH_ID = ids.CRASH_ID LEFT JOIN d ON d.CRASH_ID = ids.CRASH_ID
WHERE ids.CRASH_ID IS NOT NULL

-- Crash ids in charges or damages but in neither persons nor units, with their row counts.
WITH ids AS (SELECT CRASH_ID FROM charges UNION SELECT CRASH_ID FROM damages)
SELECT i.CRASH_ID,
       CAST((SELECT count(*) FROM charges c WHERE c.CRASH_ID = i.CRASH_ID) AS BIGINT) AS charges,
       CAST((SELECT count(*) FROM damages d WHERE d.CRASH_ID = i.CRASH_ID) AS BIGINT) AS damages
FROM ids i
WHERE i.CRASH_ID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM primary_person p WHERE p.CRASH_ID = i.CRASH_ID)
  AND NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = i.CRASH_ID)

WITH persons AS (
  SELECT DISTINCT * FROM primary_person
  WHERE CRASH_ID IS NOT NULL AND PRSN_REST_ID NOT IN ('NA', 'UNKNOWN') AND PRSN_INJRY_SEV_ID NOT IN ('NA', 'UNKNOWN')),
counts AS (
  SELECT CRASH_ID, PRSN_REST_ID, count(*) FILTER (PRSN_INJRY_SEV_ID = 'KILLED') AS killed, count(*) FILTER (PRSN_INJRY_SEV_ID <> 'KILLED') AS alive
  FROM persons GROUP BY ALL),
strata AS (
  SELECT r.PRSN_REST_ID, r.killed AS a, r.alive AS b, f.killed AS c, f.alive AS d, r.killed + r.alive + f.killed + f.alive AS n
  FROM counts r JOIN counts f ON f.CRASH_ID = r.CRASH_ID AND f.PRSN_REST_ID = 'NONE' AND r.PRSN_REST_ID <> 'NONE')
SELECT PRSN_REST_ID, count(*) AS crashes, sum(a + b) AS persons, sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio
FROM strata GROUP BY PRSN_REST_ID

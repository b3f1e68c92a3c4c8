-- Per (injury severity, restraint): person rows and their share within the severity.
WITH c AS (
  SELECT PRSN_INJRY_SEV_ID, PRSN_REST_ID, count(*) AS persons
  FROM primary_person GROUP BY PRSN_INJRY_SEV_ID, PRSN_REST_ID
)
SELECT PRSN_INJRY_SEV_ID, PRSN_REST_ID, CAST(persons AS BIGINT) AS persons,
       CAST(persons AS DOUBLE) / sum(persons) OVER (PARTITION BY PRSN_INJRY_SEV_ID) AS share
FROM c

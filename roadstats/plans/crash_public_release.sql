WITH persons AS (
  SELECT row_number() OVER () AS person, PRSN_GNDR_ID AS gender, PRSN_ETHNICITY_ID AS ethnicity, nullif(DRVR_ZIP, 'NULL') AS zip,
    PRSN_INJRY_SEV_ID IS NOT DISTINCT FROM 'KILLED' AS killed,
    CASE WHEN regexp_full_match(PRSN_AGE, ' *[0-9]+ *') AND TRY_CAST(trim(PRSN_AGE) AS BIGINT) <= 120 THEN TRY_CAST(trim(PRSN_AGE) AS BIGINT) // 10 * 10 END AS age_from
  FROM (SELECT DISTINCT * FROM primary_person)),
first AS (SELECT *, count(*) OVER (PARTITION BY age_from, gender, ethnicity, zip) AS n FROM persons),
second AS (SELECT * REPLACE (left(zip, 3) AS zip, count(*) OVER (PARTITION BY age_from, gender, ethnicity, left(zip, 3)) AS n) FROM first WHERE n < 10),
third AS (SELECT * REPLACE (NULL AS zip, count(*) OVER (PARTITION BY age_from, gender, ethnicity) AS n) FROM second WHERE n < 10),
released AS (
  SELECT 1 AS level, * FROM first WHERE n >= 10 UNION ALL
  SELECT 2, * FROM second WHERE n >= 10 UNION ALL
  SELECT 3, * FROM third WHERE n >= 10)
SELECT level, age_from, gender AS PRSN_GNDR_ID, ethnicity AS PRSN_ETHNICITY_ID, zip AS DRVR_ZIP, count(*) AS persons, count(*) FILTER (killed) AS killed
FROM released GROUP BY ALL

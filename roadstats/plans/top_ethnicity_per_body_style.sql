-- Per known body style, the ethnicity with most flat person-unit pairs.
WITH c AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS cnt
  FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID
  WHERE p.PRSN_ETHNICITY_ID NOT IN ('UNKNOWN', 'OTHER')
    AND u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
  GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
), r AS (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY cnt DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS rn FROM c
)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rn = 1

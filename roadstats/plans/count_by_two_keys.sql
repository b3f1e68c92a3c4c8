-- Flat person-unit pairs per (known body style, known ethnicity), before picking the top ethnicity.
SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, CAST(count(*) AS BIGINT) AS cnt
FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID
WHERE p.PRSN_ETHNICITY_ID NOT IN ('UNKNOWN', 'OTHER')
  AND u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID

-- Top 5 makes among units of crashes with a fatal no-airbag driver, each unit row once.
WITH c AS (
  SELECT u.VEH_MAKE_ID, count(*) AS cnt FROM units u
  WHERE u.VEH_MAKE_ID <> 'NA' AND EXISTS (
    SELECT 1 FROM primary_person p WHERE p.CRASH_ID = u.CRASH_ID AND p.PRSN_TYPE_ID = 'DRIVER'
      AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED')
  GROUP BY u.VEH_MAKE_ID
), r AS (SELECT row_number() OVER (ORDER BY cnt DESC, VEH_MAKE_ID ASC NULLS LAST) AS rnk, VEH_MAKE_ID, cnt FROM c)
SELECT CAST(rnk AS BIGINT) AS rnk, VEH_MAKE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk <= 5

-- Top 5 makes by flat (fatal no-airbag driver, unit) pairs of the same crash.
WITH pairs AS (
  SELECT u.VEH_MAKE_ID
  FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID
  WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_INJRY_SEV_ID = 'KILLED'
    AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND u.VEH_MAKE_ID <> 'NA'
), c AS (SELECT VEH_MAKE_ID, count(*) AS cnt FROM pairs GROUP BY VEH_MAKE_ID),
r AS (SELECT row_number() OVER (ORDER BY cnt DESC, VEH_MAKE_ID ASC NULLS LAST) AS rnk, VEH_MAKE_ID, cnt FROM c)
SELECT CAST(rnk AS BIGINT) AS rnk, VEH_MAKE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk <= 5

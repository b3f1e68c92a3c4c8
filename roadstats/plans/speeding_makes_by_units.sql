-- Top 5 makes of top-colour units whose crash has a speeding charge and a licensed person
-- from one of the 25 states with most charges; each unit row once.
WITH cs AS (SELECT DISTINCT CRASH_ID, DRVR_LIC_STATE_ID FROM primary_person
            WHERE CRASH_ID IS NOT NULL AND DRVR_LIC_STATE_ID <> 'NA'),
cc AS (SELECT CRASH_ID, count(*) AS n FROM charges WHERE CRASH_ID IS NOT NULL GROUP BY CRASH_ID),
states AS (
  SELECT cs.DRVR_LIC_STATE_ID FROM cs JOIN cc ON cs.CRASH_ID = cc.CRASH_ID
  GROUP BY cs.DRVR_LIC_STATE_ID ORDER BY sum(cc.n) DESC, cs.DRVR_LIC_STATE_ID ASC LIMIT 25
), colours AS (
  SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10
), c AS (
  SELECT u.VEH_MAKE_ID, count(*) AS cnt FROM units u
  WHERE u.VEH_MAKE_ID <> 'NA' AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
    AND EXISTS (SELECT 1 FROM charges ch WHERE ch.CRASH_ID = u.CRASH_ID AND ch.CHARGE LIKE '%SPEED%')
    AND EXISTS (SELECT 1 FROM primary_person p WHERE p.CRASH_ID = u.CRASH_ID
                AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
                AND p.DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM states))
  GROUP BY u.VEH_MAKE_ID
), r AS (SELECT row_number() OVER (ORDER BY cnt DESC, VEH_MAKE_ID ASC NULLS LAST) AS rnk, VEH_MAKE_ID, cnt FROM c)
SELECT CAST(rnk AS BIGINT) AS rnk, VEH_MAKE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk <= 5

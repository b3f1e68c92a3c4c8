-- Top 5 makes by the flat join of speeding charges, licensed persons, top-colour units
-- and top-state persons of the same crash.
WITH colours AS (
  SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10
), states AS (
  SELECT DRVR_LIC_STATE_ID FROM primary_person
  GROUP BY DRVR_LIC_STATE_ID ORDER BY count(*) DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 25
), s AS (SELECT CRASH_ID FROM charges WHERE CHARGE LIKE '%SPEED%'),
l AS (SELECT CRASH_ID FROM primary_person WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')),
u AS (SELECT CRASH_ID, VEH_MAKE_ID FROM units WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)),
t AS (SELECT CRASH_ID FROM primary_person WHERE DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM states WHERE DRVR_LIC_STATE_ID IS NOT NULL)),
c AS (
  SELECT u.VEH_MAKE_ID, count(*) AS cnt
  FROM s JOIN l ON s.CRASH_ID = l.CRASH_ID JOIN u ON u.CRASH_ID = s.CRASH_ID JOIN t ON t.CRASH_ID = s.CRASH_ID
  GROUP BY u.VEH_MAKE_ID
), r AS (SELECT row_number() OVER (ORDER BY cnt DESC, VEH_MAKE_ID ASC NULLS LAST) AS rnk, VEH_MAKE_ID, cnt FROM c)
SELECT CAST(rnk AS BIGINT) AS rnk, VEH_MAKE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk <= 5

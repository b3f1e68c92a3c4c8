-- Person rows whose licence state is among the 25 commonest values, NULL taking a slot.
WITH kept AS (
  SELECT DRVR_LIC_STATE_ID FROM primary_person
  GROUP BY DRVR_LIC_STATE_ID ORDER BY count(*) DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 25
)
SELECT * FROM primary_person WHERE DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM kept WHERE DRVR_LIC_STATE_ID IS NOT NULL)

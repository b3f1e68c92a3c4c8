-- Licence state with most distinct crashes that involve no female person.
WITH c AS (
  SELECT p.DRVR_LIC_STATE_ID, count(DISTINCT p.CRASH_ID) AS cnt FROM primary_person p
  WHERE p.CRASH_ID IS NOT NULL AND p.DRVR_LIC_STATE_ID <> 'NA' AND NOT EXISTS (
    SELECT 1 FROM primary_person f WHERE f.CRASH_ID = p.CRASH_ID AND f.PRSN_GNDR_ID = 'FEMALE')
  GROUP BY p.DRVR_LIC_STATE_ID
), r AS (SELECT row_number() OVER (ORDER BY cnt DESC, DRVR_LIC_STATE_ID ASC NULLS LAST) AS rnk, DRVR_LIC_STATE_ID, cnt FROM c)
SELECT CAST(rnk AS BIGINT) AS rnk, DRVR_LIC_STATE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk = 1

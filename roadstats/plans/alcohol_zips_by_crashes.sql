-- Top 5 driver ZIPs by distinct crashes with alcohol result exactly Positive.
WITH c AS (
  SELECT DRVR_ZIP, count(DISTINCT CRASH_ID) AS cnt FROM primary_person
  WHERE CRASH_ID IS NOT NULL AND PRSN_ALC_RSLT_ID = 'Positive' AND DRVR_ZIP <> 'NULL' GROUP BY DRVR_ZIP
), r AS (SELECT row_number() OVER (ORDER BY cnt DESC, DRVR_ZIP ASC NULLS LAST) AS rnk, DRVR_ZIP, cnt FROM c)
SELECT CAST(rnk AS BIGINT) AS rnk, DRVR_ZIP, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk <= 5

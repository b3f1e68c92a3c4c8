-- Licence state with most person rows of a non-NULL gender other than FEMALE.
WITH c AS (
  SELECT DRVR_LIC_STATE_ID, count(*) AS cnt FROM primary_person
  WHERE PRSN_GNDR_ID <> 'FEMALE' GROUP BY DRVR_LIC_STATE_ID
), r AS (SELECT row_number() OVER (ORDER BY cnt DESC, DRVR_LIC_STATE_ID ASC NULLS LAST) AS rnk, DRVR_LIC_STATE_ID, cnt FROM c)
SELECT CAST(rnk AS BIGINT) AS rnk, DRVR_LIC_STATE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk = 1

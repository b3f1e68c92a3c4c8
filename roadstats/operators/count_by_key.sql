-- Person rows per licence state, NULL one group.
SELECT DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS cnt FROM primary_person GROUP BY DRVR_LIC_STATE_ID

-- Alcohol result and driver ZIP of every person row.
SELECT PRSN_ALC_RSLT_ID, DRVR_ZIP FROM primary_person

-- Pairs of a fatal no-airbag driver row and a unit row of the same crash.
SELECT p.CRASH_ID, p.PRSN_TYPE_ID, p.PRSN_GNDR_ID, p.PRSN_ETHNICITY_ID, p.PRSN_INJRY_SEV_ID,
       p.PRSN_AIRBAG_ID, p.PRSN_ALC_RSLT_ID, p.DEATH_CNT, p.DRVR_LIC_TYPE_ID, p.DRVR_LIC_STATE_ID,
       p.DRVR_ZIP, p.PRSN_AGE, p.PRSN_REST_ID, u.VEH_BODY_STYL_ID, u.VEH_MAKE_ID, u.VEH_COLOR_ID,
       u.VEH_HNR_FL, u.FIN_RESP_TYPE_ID, u.VEH_DMAG_SCL_1_ID, u.VEH_DMAG_SCL_2_ID, u.VEH_MOD_YEAR
FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID
WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'

-- Distinct crashes joining a NONE damages row and an insured unit damaged above level 4.
SELECT CAST(count(DISTINCT u.CRASH_ID) AS BIGINT) AS cnt
FROM units u JOIN damages d ON u.CRASH_ID = d.CRASH_ID
WHERE d.DAMAGED_PROPERTY = 'NONE'
  AND u.FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY')
  AND ((u.VEH_DMAG_SCL_1_ID IS NOT NULL AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'DAMAGED 1 MINIMUM', 'DAMAGED 2', 'DAMAGED 3', 'DAMAGED 4', 'INVALID VALUE'))
    OR (u.VEH_DMAG_SCL_2_ID IS NOT NULL AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'DAMAGED 1 MINIMUM', 'DAMAGED 2', 'DAMAGED 3', 'DAMAGED 4', 'INVALID VALUE')))

-- Distinct crashes with an insured, severely damaged unit and no damages row naming property.
SELECT CAST(count(DISTINCT u.CRASH_ID) AS BIGINT) AS cnt FROM units u
WHERE u.CRASH_ID IS NOT NULL
  AND u.FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY')
  AND ((u.VEH_DMAG_SCL_1_ID IS NOT NULL AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'DAMAGED 1 MINIMUM', 'DAMAGED 2', 'DAMAGED 3', 'DAMAGED 4', 'INVALID VALUE'))
    OR (u.VEH_DMAG_SCL_2_ID IS NOT NULL AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'DAMAGED 1 MINIMUM', 'DAMAGED 2', 'DAMAGED 3', 'DAMAGED 4', 'INVALID VALUE')))
  AND NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID AND d.DAMAGED_PROPERTY <> 'NONE')

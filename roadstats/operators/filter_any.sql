-- Unit rows damaged above level 4 on either scale.
SELECT * FROM units
WHERE (VEH_DMAG_SCL_1_ID IS NOT NULL AND VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'DAMAGED 1 MINIMUM', 'DAMAGED 2', 'DAMAGED 3', 'DAMAGED 4', 'INVALID VALUE'))
   OR (VEH_DMAG_SCL_2_ID IS NOT NULL AND VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'DAMAGED 1 MINIMUM', 'DAMAGED 2', 'DAMAGED 3', 'DAMAGED 4', 'INVALID VALUE'))

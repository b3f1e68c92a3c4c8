-- Per crash id in any table: whether any of its rows meets each analysed condition.
WITH ids AS (
  SELECT CRASH_ID FROM primary_person UNION SELECT CRASH_ID FROM units
  UNION SELECT CRASH_ID FROM charges UNION SELECT CRASH_ID FROM damages
)
SELECT i.CRASH_ID,
  EXISTS (SELECT 1 FROM primary_person p WHERE p.CRASH_ID = i.CRASH_ID AND p.PRSN_TYPE_ID = 'DRIVER'
          AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED') AS fatal_driver,
  EXISTS (SELECT 1 FROM primary_person p WHERE p.CRASH_ID = i.CRASH_ID
          AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')) AS licensed,
  EXISTS (SELECT 1 FROM primary_person p WHERE p.CRASH_ID = i.CRASH_ID AND p.PRSN_ALC_RSLT_ID = 'Positive') AS alcohol,
  EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = i.CRASH_ID
          AND u.VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')) AS two_wheeler,
  EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = i.CRASH_ID AND u.VEH_HNR_FL = 'Y') AS hit_and_run,
  EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = i.CRASH_ID AND c.CHARGE LIKE '%SPEED%') AS speeding,
  EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = i.CRASH_ID AND d.DAMAGED_PROPERTY = 'NONE') AS property_none
FROM ids i WHERE i.CRASH_ID IS NOT NULL

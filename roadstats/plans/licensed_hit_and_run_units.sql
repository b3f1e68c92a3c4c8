-- Hit-and-run unit rows of crashes having a licensed person.
SELECT CAST(count(*) AS BIGINT) AS cnt FROM units u
WHERE u.VEH_HNR_FL = 'Y' AND EXISTS (
  SELECT 1 FROM primary_person p WHERE p.CRASH_ID = u.CRASH_ID
    AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))

-- Flat (licensed person, hit-and-run unit) pairs of the same crash.
SELECT CAST(count(*) AS BIGINT) AS cnt
FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID
WHERE p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.') AND u.VEH_HNR_FL = 'Y'

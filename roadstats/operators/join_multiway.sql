-- Rows per crash of the flat join of speeding charges, licensed persons, units and all persons.
WITH s AS (SELECT CRASH_ID FROM charges WHERE CHARGE LIKE '%SPEED%'),
l AS (SELECT CRASH_ID FROM primary_person WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
SELECT s.CRASH_ID, CAST(count(*) AS DECIMAL(38, 0)) AS cnt
FROM s JOIN l ON s.CRASH_ID = l.CRASH_ID
       JOIN units u ON u.CRASH_ID = s.CRASH_ID
       JOIN primary_person p ON p.CRASH_ID = s.CRASH_ID
GROUP BY s.CRASH_ID

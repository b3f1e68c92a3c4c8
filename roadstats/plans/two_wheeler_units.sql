-- Motorcycle and police-motorcycle unit rows.
SELECT CAST(count(*) AS BIGINT) AS cnt
FROM units
WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')

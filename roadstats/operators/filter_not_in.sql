-- Unit rows with a known body style.
SELECT * FROM units
WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')

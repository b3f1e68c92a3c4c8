-- Unit rows with a recorded make.
SELECT * FROM units WHERE VEH_MAKE_ID <> 'NA'

-- The units table, unchanged, as stored and read back.
SELECT * FROM units

-- Charge rows mentioning SPEED, case-sensitive.
SELECT * FROM charges WHERE CHARGE LIKE '%SPEED%'

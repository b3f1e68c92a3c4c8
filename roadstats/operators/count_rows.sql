-- Number of unit rows.
SELECT CAST(count(*) AS BIGINT) AS cnt FROM units

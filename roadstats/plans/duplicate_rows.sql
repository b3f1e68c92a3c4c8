-- Per table: rows, distinct rows, repeats and the most copies of one row.
WITH p AS (SELECT *, count(*) AS n FROM primary_person GROUP BY ALL),
u AS (SELECT *, count(*) AS n FROM units GROUP BY ALL),
c AS (SELECT *, count(*) AS n FROM charges GROUP BY ALL),
d AS (SELECT *, count(*) AS n FROM damages GROUP BY ALL)
SELECT 'primary_person' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS repeated_rows, CAST(coalesce(max(n), 0) AS BIGINT) AS max_copies FROM p
UNION ALL
SELECT 'units', CAST(coalesce(sum(n), 0) AS BIGINT), CAST(count(*) AS BIGINT), CAST(coalesce(sum(n), 0) - count(*) AS BIGINT), CAST(coalesce(max(n), 0) AS BIGINT) FROM u
UNION ALL
SELECT 'charges', CAST(coalesce(sum(n), 0) AS BIGINT), CAST(count(*) AS BIGINT), CAST(coalesce(sum(n), 0) - count(*) AS BIGINT), CAST(coalesce(max(n), 0) AS BIGINT) FROM c
UNION ALL
SELECT 'damages', CAST(coalesce(sum(n), 0) AS BIGINT), CAST(count(*) AS BIGINT), CAST(coalesce(sum(n), 0) - count(*) AS BIGINT), CAST(coalesce(max(n), 0) AS BIGINT) FROM d

-- Per (table, column): rows, NULLs, distinct non-NULL values and exact placeholder texts.
WITH v AS (
  SELECT 'primary_person' AS table_name, column_name, value
  FROM (FROM primary_person UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
  UNION ALL
  SELECT 'units', column_name, value FROM (FROM units UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
  UNION ALL
  SELECT 'charges', column_name, value FROM (FROM charges UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
  UNION ALL
  SELECT 'damages', column_name, value FROM (FROM damages UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
)
SELECT table_name, column_name,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_count,
       CAST(count(*) FILTER (WHERE value IN ('NA', 'NULL', 'UNKNOWN', 'N/A')) AS BIGINT) AS placeholder_count
FROM v GROUP BY table_name, column_name

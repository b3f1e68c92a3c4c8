-- Unit rows per model-year decade (integer years only) and first damage-scale label.
SELECT CAST(floor(TRY_CAST(regexp_extract(VEH_MOD_YEAR, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) / 10) * 10 AS BIGINT) AS model_decade,
       VEH_DMAG_SCL_1_ID,
       CAST(count(*) AS BIGINT) AS units
FROM units GROUP BY ALL

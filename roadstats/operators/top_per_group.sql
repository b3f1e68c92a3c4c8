-- Per body style (NULL included), the make with most unit rows.
WITH c AS (SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, count(*) AS cnt FROM units GROUP BY VEH_BODY_STYL_ID, VEH_MAKE_ID),
r AS (SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY cnt DESC, VEH_MAKE_ID ASC NULLS LAST) AS rn FROM c)
SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rn = 1

-- The 10 commonest real colours.
WITH c AS (SELECT VEH_COLOR_ID, count(*) AS cnt FROM units WHERE VEH_COLOR_ID <> 'NA' GROUP BY VEH_COLOR_ID),
r AS (SELECT row_number() OVER (ORDER BY cnt DESC, VEH_COLOR_ID ASC NULLS LAST) AS rnk, VEH_COLOR_ID, cnt FROM c)
SELECT CAST(rnk AS BIGINT) AS rnk, VEH_COLOR_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk <= 10

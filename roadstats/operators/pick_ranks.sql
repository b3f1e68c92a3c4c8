-- Makes at ranks 3 and 5 by unit rows.
WITH c AS (SELECT VEH_MAKE_ID, count(*) AS cnt FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID),
r AS (SELECT row_number() OVER (ORDER BY cnt DESC, VEH_MAKE_ID ASC NULLS LAST) AS rnk, VEH_MAKE_ID, cnt FROM c)
SELECT CAST(rnk AS BIGINT) AS rnk, VEH_MAKE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk IN (3, 5)

-- Every make (NULL included) ranked by unit rows.
WITH c AS (SELECT VEH_MAKE_ID, count(*) AS cnt FROM units GROUP BY VEH_MAKE_ID)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, VEH_MAKE_ID ASC NULLS LAST) AS BIGINT) AS rnk,
       VEH_MAKE_ID, CAST(cnt AS BIGINT) AS cnt
FROM c

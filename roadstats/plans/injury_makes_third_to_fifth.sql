-- Makes at ranks 3 to 5 by injured or killed persons of their crashes, once per make and crash.
WITH w AS (
  SELECT CRASH_ID, count(*) AS w FROM primary_person
  WHERE CRASH_ID IS NOT NULL AND PRSN_INJRY_SEV_ID NOT IN ('NOT INJURED', 'UNKNOWN') GROUP BY CRASH_ID
), m AS (SELECT DISTINCT CRASH_ID, VEH_MAKE_ID FROM units WHERE CRASH_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA'),
c AS (SELECT m.VEH_MAKE_ID, sum(w.w) AS cnt FROM m JOIN w ON m.CRASH_ID = w.CRASH_ID GROUP BY m.VEH_MAKE_ID HAVING sum(w.w) > 0),
r AS (SELECT row_number() OVER (ORDER BY cnt DESC, VEH_MAKE_ID ASC NULLS LAST) AS rnk, VEH_MAKE_ID, cnt FROM c)
SELECT CAST(rnk AS BIGINT) AS rnk, VEH_MAKE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk BETWEEN 3 AND 5

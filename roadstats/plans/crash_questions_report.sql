-- Summary of the ten questions read literally: one union of the ten answers in (analysis, rnk, item, detail, cnt) shape.
SELECT 'male_fatality_crashes' AS analysis, CAST(NULL AS BIGINT) AS rnk, CAST(NULL AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    WITH d AS (
      SELECT CRASH_ID, sum(TRY_CAST(regexp_extract(DEATH_CNT, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)) AS deaths
      FROM primary_person WHERE CRASH_ID IS NOT NULL AND PRSN_GNDR_ID = 'MALE' GROUP BY CRASH_ID
    )
    SELECT CAST(count(*) AS BIGINT) AS cnt FROM d WHERE deaths > 2
)
UNION ALL
SELECT 'two_wheeler_units' AS analysis, CAST(NULL AS BIGINT) AS rnk, CAST(NULL AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    SELECT CAST(count(*) AS BIGINT) AS cnt
    FROM units
    WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
)
UNION ALL
SELECT 'fatal_no_airbag_makes_by_units' AS analysis, rnk, CAST(VEH_MAKE_ID AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    WITH c AS (
      SELECT u.VEH_MAKE_ID, count(*) AS cnt FROM units u
      WHERE u.VEH_MAKE_ID <> 'NA' AND EXISTS (
        SELECT 1 FROM primary_person p WHERE p.CRASH_ID = u.CRASH_ID AND p.PRSN_TYPE_ID = 'DRIVER'
          AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED')
      GROUP BY u.VEH_MAKE_ID
    ), r AS (SELECT row_number() OVER (ORDER BY cnt DESC, VEH_MAKE_ID ASC NULLS LAST) AS rnk, VEH_MAKE_ID, cnt FROM c)
    SELECT CAST(rnk AS BIGINT) AS rnk, VEH_MAKE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk <= 5
)
UNION ALL
SELECT 'licensed_hit_and_run_units' AS analysis, CAST(NULL AS BIGINT) AS rnk, CAST(NULL AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    SELECT CAST(count(*) AS BIGINT) AS cnt FROM units u
    WHERE u.VEH_HNR_FL = 'Y' AND EXISTS (
      SELECT 1 FROM primary_person p WHERE p.CRASH_ID = u.CRASH_ID
        AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
)
UNION ALL
SELECT 'top_state_female_free_crashes' AS analysis, rnk, CAST(DRVR_LIC_STATE_ID AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    WITH c AS (
      SELECT p.DRVR_LIC_STATE_ID, count(DISTINCT p.CRASH_ID) AS cnt FROM primary_person p
      WHERE p.CRASH_ID IS NOT NULL AND p.DRVR_LIC_STATE_ID <> 'NA' AND NOT EXISTS (
        SELECT 1 FROM primary_person f WHERE f.CRASH_ID = p.CRASH_ID AND f.PRSN_GNDR_ID = 'FEMALE')
      GROUP BY p.DRVR_LIC_STATE_ID
    ), r AS (SELECT row_number() OVER (ORDER BY cnt DESC, DRVR_LIC_STATE_ID ASC NULLS LAST) AS rnk, DRVR_LIC_STATE_ID, cnt FROM c)
    SELECT CAST(rnk AS BIGINT) AS rnk, DRVR_LIC_STATE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk = 1
)
UNION ALL
SELECT 'injury_makes_third_to_fifth' AS analysis, rnk, CAST(VEH_MAKE_ID AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    WITH w AS (
      SELECT CRASH_ID, count(*) AS w FROM primary_person
      WHERE CRASH_ID IS NOT NULL AND PRSN_INJRY_SEV_ID NOT IN ('NOT INJURED', 'UNKNOWN') GROUP BY CRASH_ID
    ), m AS (SELECT DISTINCT CRASH_ID, VEH_MAKE_ID FROM units WHERE CRASH_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA'),
    c AS (SELECT m.VEH_MAKE_ID, sum(w.w) AS cnt FROM m JOIN w ON m.CRASH_ID = w.CRASH_ID GROUP BY m.VEH_MAKE_ID HAVING sum(w.w) > 0),
    r AS (SELECT row_number() OVER (ORDER BY cnt DESC, VEH_MAKE_ID ASC NULLS LAST) AS rnk, VEH_MAKE_ID, cnt FROM c)
    SELECT CAST(rnk AS BIGINT) AS rnk, VEH_MAKE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk BETWEEN 3 AND 5
)
UNION ALL
SELECT 'top_ethnicity_per_body_style' AS analysis, CAST(NULL AS BIGINT) AS rnk, VEH_BODY_STYL_ID AS item, PRSN_ETHNICITY_ID AS detail, cnt
FROM (
    WITH c AS (
      SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS cnt
      FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID
      WHERE p.PRSN_ETHNICITY_ID NOT IN ('UNKNOWN', 'OTHER')
        AND u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
      GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
    ), r AS (
      SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY cnt DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS rn FROM c
    )
    SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rn = 1
)
UNION ALL
SELECT 'alcohol_zips_by_crashes' AS analysis, rnk, CAST(DRVR_ZIP AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    WITH c AS (
      SELECT DRVR_ZIP, count(DISTINCT CRASH_ID) AS cnt FROM primary_person
      WHERE CRASH_ID IS NOT NULL AND PRSN_ALC_RSLT_ID = 'Positive' AND DRVR_ZIP <> 'NULL' GROUP BY DRVR_ZIP
    ), r AS (SELECT row_number() OVER (ORDER BY cnt DESC, DRVR_ZIP ASC NULLS LAST) AS rnk, DRVR_ZIP, cnt FROM c)
    SELECT CAST(rnk AS BIGINT) AS rnk, DRVR_ZIP, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk <= 5
)
UNION ALL
SELECT 'severe_insured_no_property_damage' AS analysis, CAST(NULL AS BIGINT) AS rnk, CAST(NULL AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    SELECT CAST(count(DISTINCT u.CRASH_ID) AS BIGINT) AS cnt FROM units u
    WHERE u.CRASH_ID IS NOT NULL
      AND u.FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY')
      AND ((u.VEH_DMAG_SCL_1_ID IS NOT NULL AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'DAMAGED 1 MINIMUM', 'DAMAGED 2', 'DAMAGED 3', 'DAMAGED 4', 'INVALID VALUE'))
        OR (u.VEH_DMAG_SCL_2_ID IS NOT NULL AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'DAMAGED 1 MINIMUM', 'DAMAGED 2', 'DAMAGED 3', 'DAMAGED 4', 'INVALID VALUE')))
      AND NOT EXISTS (SELECT 1 FROM damages d WHERE d.CRASH_ID = u.CRASH_ID AND d.DAMAGED_PROPERTY <> 'NONE')
)
UNION ALL
SELECT 'speeding_makes_by_units' AS analysis, rnk, CAST(VEH_MAKE_ID AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    WITH cs AS (SELECT DISTINCT CRASH_ID, DRVR_LIC_STATE_ID FROM primary_person
                WHERE CRASH_ID IS NOT NULL AND DRVR_LIC_STATE_ID <> 'NA'),
    cc AS (SELECT CRASH_ID, count(*) AS n FROM charges WHERE CRASH_ID IS NOT NULL GROUP BY CRASH_ID),
    states AS (
      SELECT cs.DRVR_LIC_STATE_ID FROM cs JOIN cc ON cs.CRASH_ID = cc.CRASH_ID
      GROUP BY cs.DRVR_LIC_STATE_ID ORDER BY sum(cc.n) DESC, cs.DRVR_LIC_STATE_ID ASC LIMIT 25
    ), colours AS (
      SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
      GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10
    ), c AS (
      SELECT u.VEH_MAKE_ID, count(*) AS cnt FROM units u
      WHERE u.VEH_MAKE_ID <> 'NA' AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
        AND EXISTS (SELECT 1 FROM charges ch WHERE ch.CRASH_ID = u.CRASH_ID AND ch.CHARGE LIKE '%SPEED%')
        AND EXISTS (SELECT 1 FROM primary_person p WHERE p.CRASH_ID = u.CRASH_ID
                    AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
                    AND p.DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM states))
      GROUP BY u.VEH_MAKE_ID
    ), r AS (SELECT row_number() OVER (ORDER BY cnt DESC, VEH_MAKE_ID ASC NULLS LAST) AS rnk, VEH_MAKE_ID, cnt FROM c)
    SELECT CAST(rnk AS BIGINT) AS rnk, VEH_MAKE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk <= 5
)

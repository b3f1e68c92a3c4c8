-- Summary of the ten answers as the batch job computes them: one union of the ten answers in (analysis, rnk, item, detail, cnt) shape.
SELECT 'male_fatality_rows' AS analysis, CAST(NULL AS BIGINT) AS rnk, CAST(NULL AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    SELECT CAST(count(*) AS BIGINT) AS cnt
    FROM primary_person
    WHERE PRSN_GNDR_ID = 'MALE'
      AND TRY_CAST(regexp_extract(DEATH_CNT, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) > 2
)
UNION ALL
SELECT 'two_wheeler_units' AS analysis, CAST(NULL AS BIGINT) AS rnk, CAST(NULL AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    SELECT CAST(count(*) AS BIGINT) AS cnt
    FROM units
    WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
)
UNION ALL
SELECT 'fatal_no_airbag_makes' AS analysis, rnk, CAST(VEH_MAKE_ID AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    WITH pairs AS (
      SELECT u.VEH_MAKE_ID
      FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID
      WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_INJRY_SEV_ID = 'KILLED'
        AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND u.VEH_MAKE_ID <> 'NA'
    ), c AS (SELECT VEH_MAKE_ID, count(*) AS cnt FROM pairs GROUP BY VEH_MAKE_ID),
    r AS (SELECT row_number() OVER (ORDER BY cnt DESC, VEH_MAKE_ID ASC NULLS LAST) AS rnk, VEH_MAKE_ID, cnt FROM c)
    SELECT CAST(rnk AS BIGINT) AS rnk, VEH_MAKE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk <= 5
)
UNION ALL
SELECT 'licensed_hit_and_run_pairs' AS analysis, CAST(NULL AS BIGINT) AS rnk, CAST(NULL AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    SELECT CAST(count(*) AS BIGINT) AS cnt
    FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID
    WHERE p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.') AND u.VEH_HNR_FL = 'Y'
)
UNION ALL
SELECT 'top_state_non_female_persons' AS analysis, rnk, CAST(DRVR_LIC_STATE_ID AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    WITH c AS (
      SELECT DRVR_LIC_STATE_ID, count(*) AS cnt FROM primary_person
      WHERE PRSN_GNDR_ID <> 'FEMALE' GROUP BY DRVR_LIC_STATE_ID
    ), r AS (SELECT row_number() OVER (ORDER BY cnt DESC, DRVR_LIC_STATE_ID ASC NULLS LAST) AS rnk, DRVR_LIC_STATE_ID, cnt FROM c)
    SELECT CAST(rnk AS BIGINT) AS rnk, DRVR_LIC_STATE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk = 1
)
UNION ALL
SELECT 'injury_makes_third_and_fifth' AS analysis, rnk, CAST(VEH_MAKE_ID AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    WITH pairs AS (
      SELECT u.VEH_MAKE_ID
      FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID
      WHERE p.PRSN_INJRY_SEV_ID IS NOT NULL AND u.VEH_MAKE_ID <> 'NA'
    ), c AS (SELECT VEH_MAKE_ID, count(*) AS cnt FROM pairs GROUP BY VEH_MAKE_ID),
    r AS (SELECT row_number() OVER (ORDER BY cnt DESC, VEH_MAKE_ID ASC NULLS LAST) AS rnk, VEH_MAKE_ID, cnt FROM c)
    SELECT CAST(rnk AS BIGINT) AS rnk, VEH_MAKE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk IN (3, 5)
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
SELECT 'alcohol_zips_by_persons' AS analysis, rnk, CAST(DRVR_ZIP AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    WITH c AS (
      SELECT DRVR_ZIP, count(*) AS cnt FROM primary_person
      WHERE PRSN_ALC_RSLT_ID = 'Positive' AND DRVR_ZIP <> 'NULL' GROUP BY DRVR_ZIP
    ), r AS (SELECT row_number() OVER (ORDER BY cnt DESC, DRVR_ZIP ASC NULLS LAST) AS rnk, DRVR_ZIP, cnt FROM c)
    SELECT CAST(rnk AS BIGINT) AS rnk, DRVR_ZIP, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk <= 5
)
UNION ALL
SELECT 'severe_insured_property_none' AS analysis, CAST(NULL AS BIGINT) AS rnk, CAST(NULL AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    SELECT CAST(count(DISTINCT u.CRASH_ID) AS BIGINT) AS cnt
    FROM units u JOIN damages d ON u.CRASH_ID = d.CRASH_ID
    WHERE d.DAMAGED_PROPERTY = 'NONE'
      AND u.FIN_RESP_TYPE_ID IN ('PROOF OF LIABILITY INSURANCE', 'LIABILITY INSURANCE POLICY')
      AND ((u.VEH_DMAG_SCL_1_ID IS NOT NULL AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'DAMAGED 1 MINIMUM', 'DAMAGED 2', 'DAMAGED 3', 'DAMAGED 4', 'INVALID VALUE'))
        OR (u.VEH_DMAG_SCL_2_ID IS NOT NULL AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'DAMAGED 1 MINIMUM', 'DAMAGED 2', 'DAMAGED 3', 'DAMAGED 4', 'INVALID VALUE')))
)
UNION ALL
SELECT 'speeding_makes_weighted' AS analysis, rnk, CAST(VEH_MAKE_ID AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail, cnt
FROM (
    WITH colours AS (
      SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
      GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10
    ), states AS (
      SELECT DRVR_LIC_STATE_ID FROM primary_person
      GROUP BY DRVR_LIC_STATE_ID ORDER BY count(*) DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 25
    ), s AS (SELECT CRASH_ID FROM charges WHERE CHARGE LIKE '%SPEED%'),
    l AS (SELECT CRASH_ID FROM primary_person WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')),
    u AS (SELECT CRASH_ID, VEH_MAKE_ID FROM units WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)),
    t AS (SELECT CRASH_ID FROM primary_person WHERE DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM states WHERE DRVR_LIC_STATE_ID IS NOT NULL)),
    c AS (
      SELECT u.VEH_MAKE_ID, count(*) AS cnt
      FROM s JOIN l ON s.CRASH_ID = l.CRASH_ID JOIN u ON u.CRASH_ID = s.CRASH_ID JOIN t ON t.CRASH_ID = s.CRASH_ID
      GROUP BY u.VEH_MAKE_ID
    ), r AS (SELECT row_number() OVER (ORDER BY cnt DESC, VEH_MAKE_ID ASC NULLS LAST) AS rnk, VEH_MAKE_ID, cnt FROM c)
    SELECT CAST(rnk AS BIGINT) AS rnk, VEH_MAKE_ID, CAST(cnt AS BIGINT) AS cnt FROM r WHERE rnk <= 5
)

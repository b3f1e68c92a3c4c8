-- Per body style: unit rows, hit-and-run rows and their share.
SELECT VEH_BODY_STYL_ID,
       CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS BIGINT) AS hit_and_run,
       CAST(count(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS DOUBLE) / count(*) AS share
FROM units GROUP BY VEH_BODY_STYL_ID

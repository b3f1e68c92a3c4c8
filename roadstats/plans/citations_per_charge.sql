-- Per charge text: rows, rows with a citation number and their share.
SELECT CHARGE, CAST(count(*) AS BIGINT) AS charges, CAST(count(CITATION_NBR) AS BIGINT) AS cited,
       CAST(count(CITATION_NBR) AS DOUBLE) / count(*) AS cited_share
FROM charges GROUP BY CHARGE

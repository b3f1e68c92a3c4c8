-- Per person type: rows, killed rows and integer death counts summed.
SELECT PRSN_TYPE_ID,
       CAST(count(*) AS BIGINT) AS persons,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS killed,
       CAST(coalesce(sum(TRY_CAST(regexp_extract(DEATH_CNT, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)), 0) AS BIGINT) AS deaths
FROM primary_person GROUP BY PRSN_TYPE_ID

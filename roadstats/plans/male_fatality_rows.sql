-- Person rows of a male whose own death count text is an integer above 2.
SELECT CAST(count(*) AS BIGINT) AS cnt
FROM primary_person
WHERE PRSN_GNDR_ID = 'MALE'
  AND TRY_CAST(regexp_extract(DEATH_CNT, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) > 2

-- Person rows of killed drivers whose airbag did not deploy.
SELECT * FROM primary_person
WHERE PRSN_TYPE_ID = 'DRIVER' AND PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_AIRBAG_ID = 'NOT DEPLOYED'

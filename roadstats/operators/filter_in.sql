-- Person rows with a valid driver licence.
SELECT * FROM primary_person WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')

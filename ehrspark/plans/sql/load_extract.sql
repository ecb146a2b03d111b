-- Rows of each table of a whole extract load.
SELECT 'patients' AS table_name, count(*) AS row_count FROM patient
UNION ALL SELECT 'observations', count(*) FROM observation
UNION ALL SELECT 'consultations', count(*) FROM consultation
UNION ALL SELECT 'drug_issues', count(*) FROM drug_issue
UNION ALL SELECT 'practices', count(*) FROM (SELECT DISTINCT pracid, CASE WHEN regexp_full_match(trim(lcd), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(lcd), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(uts), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(uts), '%d/%m/%Y') AS DATE) END, region FROM practice)
UNION ALL SELECT 'lookup_medical_dictionary', count(*) FROM medical_dictionary
UNION ALL SELECT 'lookup_product_dictionary', count(*) FROM product_dictionary
UNION ALL SELECT 'lookup_dosage_lookup', count(*) FROM dosage_lookup

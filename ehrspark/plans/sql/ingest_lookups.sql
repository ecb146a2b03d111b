-- Rows of each stored dictionary lookup table.
SELECT 'lookup_medical_dictionary' AS table_name, count(*) AS row_count FROM medical_dictionary
UNION ALL SELECT 'lookup_product_dictionary', count(*) FROM product_dictionary
UNION ALL SELECT 'lookup_dosage_lookup', count(*) FROM dosage_lookup

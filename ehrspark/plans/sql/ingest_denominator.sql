-- Rows of the whole-population denominator tables.
SELECT 'acceptable_patients' AS table_name, count(*) AS row_count FROM patient WHERE acceptable = 1
UNION ALL SELECT 'practices', count(*) FROM practice
UNION ALL SELECT 'linkages', count(*) FROM linkage_eligibility

-- Medical dictionary rows, unchanged, for the codes of the symptom list.
SELECT d.*
FROM medical_dictionary d
WHERE CAST(d.medcodeid AS VARCHAR) IN (SELECT code FROM code_list WHERE list_name = 'symptom')

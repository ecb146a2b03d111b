-- One dictionary term per symptom code whose category id lies in 11 to 32.
SELECT d.medcodeid, min(d.term) AS term
FROM medical_dictionary d
WHERE CAST(d.medcodeid AS VARCHAR) IN (SELECT code FROM code_list WHERE list_name = 'symptom')
  AND d.emiscodecategoryid >= 11 AND d.emiscodecategoryid < 33
GROUP BY d.medcodeid

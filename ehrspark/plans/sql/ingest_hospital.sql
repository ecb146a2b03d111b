-- Hospital episode diagnoses of research-acceptable patients with episode dates parsed.
SELECT patid, spno, epikey, CASE WHEN regexp_full_match(trim(admidate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(admidate), '%d/%m/%Y') AS DATE) END AS admidate, CASE WHEN regexp_full_match(trim(discharged), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(discharged), '%d/%m/%Y') AS DATE) END AS discharged, CASE WHEN regexp_full_match(trim(epistart), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(epistart), '%d/%m/%Y') AS DATE) END AS epistart,
       CASE WHEN regexp_full_match(trim(epiend), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(epiend), '%d/%m/%Y') AS DATE) END AS epiend, icd, icdx, d_order
FROM hes_diagnosis WHERE patid IN (SELECT patid FROM patient WHERE acceptable = 1)

-- Typed patient table: eight study columns with registration and death dates parsed.
SELECT patid, pracid, gender, yob, CASE WHEN regexp_full_match(trim(regstartdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regstartdate), '%d/%m/%Y') AS DATE) END AS regstartdate, CASE WHEN regexp_full_match(trim(regenddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regenddate), '%d/%m/%Y') AS DATE) END AS regenddate,
       CASE WHEN regexp_full_match(trim(emis_ddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(emis_ddate), '%d/%m/%Y') AS DATE) END AS emis_ddate, CASE WHEN regexp_full_match(trim(derived_ddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(derived_ddate), '%d/%m/%Y') AS DATE) END AS derived_ddate
FROM patient

-- Observation periods per patient from registration, measurement records, drug issues and admissions.
WITH mcodes AS (SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid FROM code_list WHERE list_name = 'measurement')
SELECT patid AS person_id, CASE WHEN regexp_full_match(trim(regstartdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regstartdate), '%d/%m/%Y') AS DATE) END AS observation_period_start_date,
       CASE WHEN regexp_full_match(trim(regenddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regenddate), '%d/%m/%Y') AS DATE) END AS observation_period_end_date, 'OTHER' AS source
FROM patient
UNION ALL
SELECT patid, min(CASE WHEN regexp_full_match(trim(obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obsdate), '%d/%m/%Y') AS DATE) END), max(CASE WHEN regexp_full_match(trim(obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obsdate), '%d/%m/%Y') AS DATE) END), 'ROUTINE_OBS'
FROM observation WHERE medcodeid IN (SELECT medcodeid FROM mcodes) GROUP BY patid
UNION ALL
SELECT patid, min(CASE WHEN regexp_full_match(trim(issuedate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(issuedate), '%d/%m/%Y') AS DATE) END), max(CASE WHEN regexp_full_match(trim(issuedate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(issuedate), '%d/%m/%Y') AS DATE) END), 'DRUGS' FROM drug_issue GROUP BY patid
UNION ALL
SELECT patid, min(CASE WHEN regexp_full_match(trim(admidate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(admidate), '%d/%m/%Y') AS DATE) END), max(CASE WHEN regexp_full_match(trim(admidate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(admidate), '%d/%m/%Y') AS DATE) END), 'HOSP_AD' FROM hes_diagnosis GROUP BY patid

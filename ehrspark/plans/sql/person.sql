-- Person table: diagnosed patients with a linkage row whose first diagnosis is on or after 15 June of yob.
WITH codes AS (
    SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid FROM code_list WHERE list_name = 'cohort' AND category = 'diabetes'
),
diag AS (
    SELECT patid, min(CASE WHEN regexp_full_match(trim(obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obsdate), '%d/%m/%Y') AS DATE) END) AS date_diag FROM observation
    WHERE medcodeid IN (SELECT medcodeid FROM codes) GROUP BY patid
),
death AS (SELECT patid, min(CASE WHEN regexp_full_match(trim(dod), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(dod), '%d/%m/%Y') AS DATE) END) AS date_of_death FROM death_registration GROUP BY patid)
SELECT p.patid AS person_id, make_date(p.yob, 6, 15) AS date_of_birth, de.date_of_death, d.date_diag,
       2 AS dm_type, 2 AS true_diag, 'Unknown' AS ethnicity, l.e2019_imd_5 AS ses
FROM patient p
JOIN diag d ON d.patid = p.patid
JOIN linkage_eligibility l ON l.patid = p.patid
LEFT JOIN death de ON de.patid = p.patid
WHERE d.date_diag IS NOT NULL AND d.date_diag >= make_date(p.yob, 6, 15)

-- First admission per patient and ICD code (type 6) plus underlying (1) and further (2) causes of death.
WITH deaths AS (SELECT DISTINCT * FROM death_registration),
causes AS (
    SELECT patid, CASE WHEN regexp_full_match(trim(dod), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(dod), '%d/%m/%Y') AS DATE) END AS dod, unnest([cause, cause1, cause2, cause3, cause4, cause5, cause6, cause7, cause8,
                                         cause9, cause10, cause11, cause12, cause13, cause14, cause15]) AS code,
           unnest(['1', '2', '2', '2', '2', '2', '2', '2', '2', '2', '2', '2', '2', '2', '2', '2']) AS ctype
    FROM deaths
)
SELECT patid AS person_id, min(CASE WHEN regexp_full_match(trim(admidate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(admidate), '%d/%m/%Y') AS DATE) END) AS condition_start_date, icd AS icd10_code, '6' AS condition_type
FROM hes_diagnosis GROUP BY patid, icd
UNION ALL
SELECT patid, dod, code, ctype FROM causes WHERE dod IS NOT NULL AND code IS NOT NULL

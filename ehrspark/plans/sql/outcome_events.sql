-- Hospital diagnoses whose dotless ICD code is LIKE an outcome prefix, one row per matching pattern.
WITH patterns AS (
    SELECT DISTINCT replace(CASE WHEN strpos(code, ' ') > 0 THEN substr(code, 1, strpos(code, ' ') - 1) ELSE code END, '.', '') || '%' AS baitcode
    FROM code_list WHERE list_name = 'outcome'
)
SELECT h.patid, h.spno, h.epikey, CASE WHEN regexp_full_match(trim(h.epistart), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(h.epistart), '%d/%m/%Y') AS DATE) END AS epistart, h.icd, h.d_order,
       replace(h.icd, '.', '') AS matchcode, p.baitcode
FROM hes_diagnosis h JOIN patterns p ON replace(h.icd, '.', '') LIKE p.baitcode

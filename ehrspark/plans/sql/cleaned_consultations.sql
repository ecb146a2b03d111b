-- Every consultation except those dated in a year before the patient's birth year.
SELECT c.patid, c.consid, CASE WHEN regexp_full_match(trim(c.consdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(c.consdate), '%d/%m/%Y') AS DATE) END AS consdate, c.conssourceid, c.constype, c.consmedcodeid
FROM consultation c LEFT JOIN patient p ON p.patid = c.patid
WHERE NOT coalesce(CASE WHEN regexp_full_match(trim(c.consdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(c.consdate), '%d/%m/%Y') AS DATE) END IS NOT NULL AND p.yob IS NOT NULL AND year(CASE WHEN regexp_full_match(trim(c.consdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(c.consdate), '%d/%m/%Y') AS DATE) END) < p.yob, false)

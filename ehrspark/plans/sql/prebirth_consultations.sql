-- Consultations dated in a year before the patient's birth year, with yob and registration start.
SELECT c.patid, c.consid, CASE WHEN regexp_full_match(trim(c.consdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(c.consdate), '%d/%m/%Y') AS DATE) END AS consdate, c.conssourceid, c.constype, c.consmedcodeid,
       p.yob, CASE WHEN regexp_full_match(trim(p.regstartdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(p.regstartdate), '%d/%m/%Y') AS DATE) END AS regstartdate
FROM consultation c JOIN patient p ON p.patid = c.patid
WHERE CASE WHEN regexp_full_match(trim(c.consdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(c.consdate), '%d/%m/%Y') AS DATE) END IS NOT NULL AND year(CASE WHEN regexp_full_match(trim(c.consdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(c.consdate), '%d/%m/%Y') AS DATE) END) < p.yob

-- Death registrations of research-acceptable patients with registration and death dates parsed.
SELECT patid, pracid, CASE WHEN regexp_full_match(trim(dor), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(dor), '%d/%m/%Y') AS DATE) END AS dor, CASE WHEN regexp_full_match(trim(dod), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(dod), '%d/%m/%Y') AS DATE) END AS dod, match_rank, cause, cause1, cause2, cause3, cause4, cause5,
       cause6, cause7, cause8, cause9, cause10, cause11, cause12, cause13, cause14, cause15
FROM death_registration WHERE patid IN (SELECT patid FROM patient WHERE acceptable = 1)

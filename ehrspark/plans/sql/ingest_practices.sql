-- Practice rows merged to distinct typed rows.
SELECT DISTINCT pracid, CASE WHEN regexp_full_match(trim(lcd), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(lcd), '%d/%m/%Y') AS DATE) END AS lcd, CASE WHEN regexp_full_match(trim(uts), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(uts), '%d/%m/%Y') AS DATE) END AS uts, region FROM practice

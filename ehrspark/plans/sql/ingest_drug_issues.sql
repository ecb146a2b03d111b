-- Typed drug issue table: seven study columns, every delivered row kept, issue date parsed.
SELECT patid, prodcodeid, CASE WHEN regexp_full_match(trim(issuedate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(issuedate), '%d/%m/%Y') AS DATE) END AS issuedate, dosageid, quantity, quantunitid, duration FROM drug_issue

-- Distinct drug issues of the study products, tagged with their substance.
WITH products AS (
    SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS prodcodeid, category AS substance
    FROM code_list WHERE list_name = 'exposure'
),
ex AS (
    SELECT DISTINCT d.patid, d.prodcodeid, CASE WHEN regexp_full_match(trim(d.issuedate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(d.issuedate), '%d/%m/%Y') AS DATE) END AS issuedate, d.dosageid, d.quantity,
           d.quantunitid, d.duration, p.substance
    FROM drug_issue d JOIN products p ON p.prodcodeid = d.prodcodeid
)
SELECT * FROM ex

-- Covariate observation rows per covariate, and study drug issues per ATC code.
WITH codes AS (
    SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid, category AS baseline FROM code_list WHERE list_name = 'covariate'
),
cov AS (
    SELECT DISTINCT o.patid, o.medcodeid, CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END AS obsdate, o.value, o.numrangelow AS minval,
           o.numrangehigh AS maxval, o.numunitid, c.baseline
    FROM observation o JOIN codes c ON c.medcodeid = o.medcodeid
)
,
products AS (
    SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS prodcodeid, category AS substance
    FROM code_list WHERE list_name = 'exposure'
),
ex AS (
    SELECT DISTINCT d.patid, d.prodcodeid, CASE WHEN regexp_full_match(trim(d.issuedate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(d.issuedate), '%d/%m/%Y') AS DATE) END AS issuedate, d.dosageid, d.quantity,
           d.quantunitid, d.duration, p.substance
    FROM drug_issue d JOIN products p ON p.prodcodeid = d.prodcodeid
)
SELECT 'covariate' AS kind, baseline AS name, count(*) AS row_count FROM cov GROUP BY baseline
UNION ALL
SELECT 'atc', pd.atc, count(*) FROM ex JOIN product_dictionary pd ON pd.prodcodeid = ex.prodcodeid GROUP BY pd.atc

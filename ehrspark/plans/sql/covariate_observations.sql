-- Distinct observations of the covariate codes with covariate name, recorded range and unit id.
WITH codes AS (
    SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid, category AS baseline FROM code_list WHERE list_name = 'covariate'
),
cov AS (
    SELECT DISTINCT o.patid, o.medcodeid, CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END AS obsdate, o.value, o.numrangelow AS minval,
           o.numrangehigh AS maxval, o.numunitid, c.baseline
    FROM observation o JOIN codes c ON c.medcodeid = o.medcodeid
)
SELECT * FROM cov

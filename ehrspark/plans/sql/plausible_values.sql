-- Covariate observations whose numeric value is within the covariate's limits; unchecked covariates keep all.
WITH codes AS (
    SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid, category AS baseline FROM code_list WHERE list_name = 'covariate'
),
cov AS (
    SELECT DISTINCT o.patid, o.medcodeid, CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END AS obsdate, o.value, o.numrangelow AS minval,
           o.numrangehigh AS maxval, o.numunitid, c.baseline
    FROM observation o JOIN codes c ON c.medcodeid = o.medcodeid
)
, limits AS (SELECT category AS baseline, min(low) AS low, max(high) AS high FROM code_list WHERE list_name = 'covariate' GROUP BY category)
SELECT c.*, CASE WHEN regexp_full_match(trim(c.value), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(c.value) AS DOUBLE) END AS value_num
FROM cov c LEFT JOIN limits l ON l.baseline = c.baseline
WHERE (l.low IS NULL AND l.high IS NULL)
   OR (CASE WHEN regexp_full_match(trim(c.value), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(c.value) AS DOUBLE) END IS NOT NULL AND (l.low IS NULL OR CASE WHEN regexp_full_match(trim(c.value), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(c.value) AS DOUBLE) END >= l.low) AND (l.high IS NULL OR CASE WHEN regexp_full_match(trim(c.value), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(c.value) AS DOUBLE) END <= l.high))

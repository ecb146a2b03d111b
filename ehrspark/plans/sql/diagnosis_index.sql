-- Every patient's first diabetes diagnosis with strict checks against registration and the
-- study period 2000-01-01 to 2019-12-31.
WITH codes AS (
    SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid
    FROM code_list WHERE list_name = 'cohort' AND category = 'diabetes'
),
events AS (
    SELECT patid, medcodeid, CASE WHEN regexp_full_match(trim(obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obsdate), '%d/%m/%Y') AS DATE) END AS d
    FROM observation WHERE medcodeid IN (SELECT medcodeid FROM codes)
),
firsts AS (
    SELECT patid, d, CAST(medcodeid AS VARCHAR) AS code,
           row_number() OVER (PARTITION BY patid ORDER BY d ASC NULLS LAST, CAST(medcodeid AS VARCHAR)) AS rn
    FROM events
),
p AS (SELECT patid, yob, CASE WHEN regexp_full_match(trim(regstartdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regstartdate), '%d/%m/%Y') AS DATE) END AS rs, CASE WHEN regexp_full_match(trim(regenddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regenddate), '%d/%m/%Y') AS DATE) END AS re FROM patient)
SELECT p.patid, p.yob, f.code AS indexcode, p.rs AS regstartdate, p.re AS regenddate,
       DATE '2000-01-01' AS studystartdate, DATE '2019-12-31' AS studyenddate, f.d AS indexdate,
       p.rs < f.d AS rsd, (p.re IS NULL OR p.re > f.d) AS red,
       DATE '2000-01-01' < f.d AS sps, DATE '2019-12-31' > f.d AS spe
FROM p LEFT JOIN firsts f ON f.patid = p.patid AND f.rn = 1

-- Every patient's first diabetes diagnosis among events dated in a year after the birth year.
WITH codes AS (
    SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid
    FROM code_list WHERE list_name = 'cohort' AND category = 'diabetes'
),
events AS (
    SELECT o.patid, o.medcodeid, CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END AS d
    FROM observation o JOIN patient p ON p.patid = o.patid
    WHERE o.medcodeid IN (SELECT medcodeid FROM codes)
      AND CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END IS NOT NULL AND year(CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END) > p.yob
),
firsts AS (
    SELECT patid, d, CAST(medcodeid AS VARCHAR) AS code,
           row_number() OVER (PARTITION BY patid ORDER BY d, CAST(medcodeid AS VARCHAR)) AS rn
    FROM events
)
SELECT p.patid, f.d AS indexdate, f.code AS indexcode
FROM patient p LEFT JOIN firsts f ON f.patid = p.patid AND f.rn = 1

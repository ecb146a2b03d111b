-- Each patient's base date: the first diabetes diagnosis moved to a registration or study bound.
WITH codes AS (
    SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid
    FROM code_list WHERE list_name = 'cohort' AND category = 'diabetes'
),
events AS (
    SELECT patid, medcodeid, CASE WHEN regexp_full_match(trim(obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obsdate), '%d/%m/%Y') AS DATE) END AS d
    FROM observation WHERE medcodeid IN (SELECT medcodeid FROM codes)
),
firsts AS (
    SELECT patid, d,
           row_number() OVER (PARTITION BY patid ORDER BY d ASC NULLS LAST, CAST(medcodeid AS VARCHAR)) AS rn
    FROM events
),
p AS (SELECT patid, yob, CASE WHEN regexp_full_match(trim(regstartdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regstartdate), '%d/%m/%Y') AS DATE) END AS rs, CASE WHEN regexp_full_match(trim(regenddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regenddate), '%d/%m/%Y') AS DATE) END AS re FROM patient),
flags AS (
    SELECT p.patid, p.yob, p.rs, p.re, f.d AS indexdate,
           p.rs < f.d AS rsd, (p.re IS NULL OR p.re > f.d) AS red,
           DATE '2000-01-01' < f.d AS sps, DATE '2019-12-31' > f.d AS spe
    FROM p LEFT JOIN firsts f ON f.patid = p.patid AND f.rn = 1
),
tests AS (
    SELECT *, rsd AND red AND sps AND spe AS t1, red AND sps AND spe AS t2, sps AND spe AS t3, spe AS t4
    FROM flags
)
SELECT patid, yob, indexdate,
       CASE WHEN t1 IS NULL THEN NULL WHEN t1 THEN indexdate
            WHEN t2 IS NULL THEN NULL WHEN t2 THEN rs
            WHEN t3 IS NULL THEN NULL WHEN t3 THEN re
            WHEN t4 IS NULL THEN NULL WHEN t4 THEN DATE '2000-01-01'
            ELSE DATE '2019-12-31' END AS basedate
FROM tests

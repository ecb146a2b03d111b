-- First diagnosis per patient and condition type, kept for index ages 0 to 16.
WITH codes AS (
    SELECT DISTINCT TRY_CAST(code AS BIGINT) AS medcodeid, category AS codetype
    FROM code_list
    WHERE list_name = 'cohort' AND CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code
),
events AS (
    SELECT o.patid, c.codetype, o.medcodeid,
           CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END AS d
    FROM observation o JOIN codes c ON o.medcodeid = c.medcodeid
    WHERE o.patid IN (SELECT patid FROM patient)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY patid, codetype
                                 ORDER BY d ASC NULLS LAST, CAST(medcodeid AS VARCHAR)) AS rn
    FROM events
)
SELECT r.patid, 'cases' AS cohort, r.codetype, 1 AS "case",
       CAST(year(r.d) - p.yob AS INTEGER) AS indexage, r.d AS indexdate,
       CAST(r.medcodeid AS VARCHAR) AS indexcode
FROM ranked r JOIN patient p ON p.patid = r.patid
WHERE r.rn = 1 AND r.d IS NOT NULL AND year(r.d) - p.yob BETWEEN 0 AND 16

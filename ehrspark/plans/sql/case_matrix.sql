-- One row per case patient (ages 0 to 16) with a 0/1 flag per condition type.
WITH codes AS (
    SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid, category AS codetype
    FROM code_list WHERE list_name = 'cohort'
),
events AS (
    SELECT o.patid, c.codetype, o.medcodeid, CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END AS d
    FROM observation o JOIN codes c ON o.medcodeid = c.medcodeid
    WHERE o.patid IN (SELECT patid FROM patient)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY patid, codetype
                                 ORDER BY d ASC NULLS LAST, CAST(medcodeid AS VARCHAR)) AS rn
    FROM events
),
cases AS (
    SELECT r.patid, 'cases' AS cohort, r.codetype, CAST(year(r.d) - p.yob AS INTEGER) AS indexage, r.d AS indexdate
    FROM ranked r JOIN patient p ON p.patid = r.patid
    WHERE r.rn = 1 AND r.d IS NOT NULL AND year(r.d) - p.yob BETWEEN 0 AND 16
)
SELECT patid, 'cases' AS cohort,
       CAST(max(CASE WHEN codetype = 'diabetes' THEN 1 ELSE 0 END) AS INTEGER) AS diabetes,
       CAST(max(CASE WHEN codetype = 'mouth_ulcer' THEN 1 ELSE 0 END) AS INTEGER) AS mouth_ulcer,
       CAST(max(CASE WHEN codetype = 'asthma' THEN 1 ELSE 0 END) AS INTEGER) AS asthma
FROM cases GROUP BY patid

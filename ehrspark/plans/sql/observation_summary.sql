-- Per case, study and symptom code: dated events before the index date with week span, ages and terms.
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
    SELECT r.patid, p.yob, 'cases' AS cohort, r.codetype, CAST(year(r.d) - p.yob AS INTEGER) AS indexage, r.d AS indexdate
    FROM ranked r JOIN patient p ON p.patid = r.patid
    WHERE r.rn = 1 AND r.d IS NOT NULL AND year(r.d) - p.yob BETWEEN 0 AND 16
)
, sym AS (SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid FROM code_list WHERE list_name = 'symptom'),
per_code AS (
    SELECT c.patid, c.yob, c.cohort, c.codetype, c.indexage, o.medcodeid, count(*) AS occurrences,
           min(CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END) AS first, max(CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END) AS last
    FROM cases c JOIN observation o ON o.patid = c.patid
    WHERE o.medcodeid IN (SELECT medcodeid FROM sym) AND CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END < c.indexdate
    GROUP BY c.patid, c.yob, c.cohort, c.codetype, c.indexage, o.medcodeid
)
SELECT p.patid, p.cohort, p.codetype, p.medcodeid, p.occurrences,
       CAST(floor(date_diff('day', p.first, p.last) / 7) AS BIGINT) AS timescale,
       CAST(year(p.first) - p.yob AS INTEGER) AS agef, CAST(year(p.last) - p.yob AS INTEGER) AS agel,
       CAST(p.indexage AS INTEGER) AS agei, d.snomedctconceptid, d.snomedctdescriptionid, d.term
FROM per_code p JOIN medical_dictionary d ON d.medcodeid = p.medcodeid

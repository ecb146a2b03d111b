-- Per symptom code and arm of the mouth ulcer study: patients and min, max, mean events, with case shares.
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
, means AS (SELECT codetype, avg(indexage)::DOUBLE AS m FROM cases GROUP BY codetype),
members AS (
    SELECT c.patid, c.codetype AS study, 'case' AS arm, CAST(c.indexage AS DOUBLE) AS indexage, p.yob
    FROM cases c JOIN patient p ON p.patid = c.patid
    UNION ALL
    SELECT p.patid, m.codetype, 'cont', m.m, p.yob
    FROM patient p CROSS JOIN means m WHERE p.patid NOT IN (SELECT patid FROM cases)
),
sym AS (SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid FROM code_list WHERE list_name = 'symptom'),
ev AS (
    SELECT m.study, m.arm, m.patid, o.medcodeid
    FROM observation o JOIN members m ON m.patid = o.patid
    WHERE o.medcodeid IN (SELECT medcodeid FROM sym) AND CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END IS NOT NULL
      AND year(CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END) - m.yob <= m.indexage
),
totals AS (
    SELECT study, count(*) FILTER (WHERE arm = 'case') AS cases_total, count(*) FILTER (WHERE arm = 'cont') AS conts_total
    FROM members GROUP BY study
)
, per_patient AS (SELECT arm, medcodeid, patid, count(*) AS k FROM ev WHERE study = 'mouth_ulcer' GROUP BY 1, 2, 3),
per_arm AS (
    SELECT medcodeid,
           count(*) FILTER (WHERE arm = 'case') AS case_patients, coalesce(min(k) FILTER (WHERE arm = 'case'), 0) AS case_min,
           coalesce(max(k) FILTER (WHERE arm = 'case'), 0) AS case_max, coalesce(avg(k) FILTER (WHERE arm = 'case'), 0)::DOUBLE AS case_mean,
           count(*) FILTER (WHERE arm = 'cont') AS cont_patients, coalesce(min(k) FILTER (WHERE arm = 'cont'), 0) AS cont_min,
           coalesce(max(k) FILTER (WHERE arm = 'cont'), 0) AS cont_max, coalesce(avg(k) FILTER (WHERE arm = 'cont'), 0)::DOUBLE AS cont_mean
    FROM per_patient GROUP BY medcodeid
),
contrast AS (
    SELECT *, case_mean / (case_mean + cont_mean) AS share_mean,
           CAST(case_patients AS DOUBLE) / (case_patients + cont_patients) AS share_patients
    FROM per_arm
)
SELECT * FROM contrast

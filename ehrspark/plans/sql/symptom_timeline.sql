-- Cases with each symptom by years before diagnosis, against controls of the same age.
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
),
cases AS (
    SELECT r.patid, r.codetype AS study, CAST(year(r.d) - p.yob AS INTEGER) AS indexage
    FROM ranked r JOIN patient p ON p.patid = r.patid
    WHERE r.rn = 1 AND r.d IS NOT NULL AND year(r.d) - p.yob BETWEEN 0 AND 16
),
p AS (
    SELECT DISTINCT patid, gender, yob, CASE WHEN regexp_full_match(trim(regstartdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regstartdate), '%d/%m/%Y') AS DATE) END AS rs, coalesce(CASE WHEN regexp_full_match(trim(regenddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regenddate), '%d/%m/%Y') AS DATE) END, DATE '9999-01-01') AS re FROM patient
),
symptoms AS (
    SELECT DISTINCT TRY_CAST(code AS BIGINT) AS medcodeid FROM code_list
    WHERE list_name = 'symptom' AND CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code
),
seen AS (
    SELECT p.patid, a.age, p.yob + a.age AS year, p.patid IN (SELECT patid FROM cases) AS is_case
    FROM p, (SELECT CAST(unnest(range(0, 17)) AS INTEGER) AS age) a WHERE make_date(p.yob + a.age, 7, 1) BETWEEN p.rs AND p.re
),
recorded AS (
    SELECT DISTINCT o.patid, o.medcodeid, year(CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END) AS year
    FROM observation o JOIN symptoms USING (medcodeid)
),
shares AS (
    SELECT s.age, m.medcodeid, count(r.patid) / count(*) AS share
    FROM seen s CROSS JOIN symptoms m
    LEFT JOIN recorded r ON r.patid = s.patid AND r.year = s.year AND r.medcodeid = m.medcodeid
    WHERE NOT s.is_case GROUP BY ALL
),
rows AS (
    SELECT c.study, h.medcodeid, c.indexage - s.age AS years_before, h.share, r.patid IS NOT NULL AS has
    FROM cases c JOIN seen s ON s.patid = c.patid AND s.age <= c.indexage JOIN shares h ON h.age = s.age
    LEFT JOIN recorded r ON r.patid = s.patid AND r.year = s.year AND r.medcodeid = h.medcodeid
)
SELECT study, medcodeid, years_before, count(*) AS cases, count(*) FILTER (has) AS cases_with, sum(share) AS expected,
       CASE WHEN sum(share) > 0 THEN count(*) FILTER (has) / sum(share) WHEN bool_or(has) THEN CAST('inf' AS DOUBLE) END AS ratio
FROM rows GROUP BY study, medcodeid, years_before

-- Prevalence of each study condition on 1 July 2019 by ethnic group and deprivation quintile, plain and standardised for age and gender.
WITH conditions AS (SELECT DISTINCT category AS condition FROM code_list WHERE list_name = 'cohort' AND category IS NOT NULL),
p AS (
    SELECT DISTINCT patid, gender, yob, CASE WHEN regexp_full_match(trim(regstartdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regstartdate), '%d/%m/%Y') AS DATE) END AS rs, coalesce(CASE WHEN regexp_full_match(trim(regenddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regenddate), '%d/%m/%Y') AS DATE) END, DATE '9999-01-01') AS re FROM patient
),
dx AS (
    SELECT o.patid, l.category AS condition, min(CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END) AS since
    FROM observation o JOIN code_list l ON l.list_name = 'cohort' AND l.code = CAST(o.medcodeid AS VARCHAR) JOIN p ON p.patid = o.patid
    WHERE year(CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END) > p.yob GROUP BY 1, 2
),
people AS (
    SELECT p.patid, p.gender, floor((2019 - p.yob) / 10.0) AS band, coalesce(h.gen_ethnicity, 'Unknown') AS ethnicity,
           coalesce(CAST(l.e2019_imd_5 AS VARCHAR), 'Unknown') AS deprivation
    FROM p LEFT JOIN hes_patient h USING (patid) LEFT JOIN linkage_eligibility l USING (patid)
    WHERE DATE '2019-07-01' BETWEEN p.rs AND p.re
),
grouped AS (
    SELECT patid, gender, band, 'ethnicity' AS grouping, ethnicity AS group_name FROM people
    UNION ALL SELECT patid, gender, band, 'deprivation', deprivation FROM people
),
strata AS (
    SELECT c.condition, g.grouping, g.group_name, g.gender, g.band, count(*) AS n, count(dx.patid) AS ill
    FROM conditions c CROSS JOIN grouped g
    LEFT JOIN dx ON dx.patid = g.patid AND dx.condition = c.condition AND dx.since <= DATE '2019-07-01' GROUP BY ALL
),
weights AS (SELECT gender, band, count(*) AS weight FROM people GROUP BY ALL)
SELECT condition, grouping, group_name, CAST(sum(n) AS BIGINT) AS registered, CAST(sum(ill) AS BIGINT) AS prevalent,
       sum(ill) / sum(n) AS prevalence, sum(weight * (ill / n)) / sum(weight) AS standardised
FROM strata JOIN weights USING (gender, band) GROUP BY ALL

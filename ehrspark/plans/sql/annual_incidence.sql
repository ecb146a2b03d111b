-- Yearly incidence and prevalence of each study condition among registered patients, by gender.
WITH conditions AS (SELECT DISTINCT category AS condition FROM code_list WHERE list_name = 'cohort' AND category IS NOT NULL),
years AS (SELECT CAST(unnest(range(2000, 2020)) AS INTEGER) AS year),
genders AS (SELECT DISTINCT gender FROM patient),
p AS (
    SELECT DISTINCT patid, gender, yob, CASE WHEN regexp_full_match(trim(regstartdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regstartdate), '%d/%m/%Y') AS DATE) END AS rs, coalesce(CASE WHEN regexp_full_match(trim(regenddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regenddate), '%d/%m/%Y') AS DATE) END, DATE '9999-01-01') AS re FROM patient
),
dx AS (
    SELECT o.patid, l.category AS condition, min(CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END) AS since
    FROM observation o JOIN code_list l ON l.list_name = 'cohort' AND l.code = CAST(o.medcodeid AS VARCHAR) JOIN p ON p.patid = o.patid
    WHERE year(CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END) > p.yob GROUP BY 1, 2
),
each AS (
    SELECT c.condition, y.year, g.gender, p.patid, dx.since, p.rs, p.re,
           make_date(y.year, 7, 1) BETWEEN p.rs AND p.re AS there,
           greatest(0, date_diff('day', greatest(p.rs, make_date(y.year, 1, 1)),
                                 least(p.re + 1, coalesce(dx.since, DATE '9999-01-01'), make_date(y.year + 1, 1, 1)))) AS free_days
    FROM conditions c CROSS JOIN years y CROSS JOIN genders g
    LEFT JOIN p ON p.gender = g.gender AND p.rs IS NOT NULL
    LEFT JOIN dx ON dx.patid = p.patid AND dx.condition = c.condition
),
sums AS (
    SELECT condition, year, gender, count(*) FILTER (there) AS registered,
           count(*) FILTER (there AND since <= make_date(year, 7, 1)) AS prevalent,
           count(*) FILTER (year(since) = year AND since BETWEEN rs AND re) AS new_cases,
           coalesce(sum(free_days), 0) / 365.25 AS person_years
    FROM each GROUP BY ALL
)
SELECT condition, year, gender, registered, prevalent, prevalent / nullif(registered, 0) AS prevalence, new_cases,
       CAST(person_years AS DOUBLE) AS person_years, CAST(1000 * new_cases / nullif(person_years, 0) AS DOUBLE) AS incidence
FROM sums

-- Mean consultation rate freq / (1 + period) before index per cohort and study, over cases who consulted.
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
, cons AS (SELECT patid, consid, CASE WHEN regexp_full_match(trim(consdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(consdate), '%d/%m/%Y') AS DATE) END AS consdate FROM consultation),
per_case AS (
    SELECT c.patid, c.yob, c.cohort, c.codetype, c.indexdate, min(k.consdate) AS first_obs, max(k.consdate) AS last_obs,
           count(DISTINCT k.consid) AS freq
    FROM cases c JOIN cons k ON k.patid = c.patid
    WHERE k.consdate IS NOT NULL AND k.consdate < c.indexdate
    GROUP BY c.patid, c.yob, c.cohort, c.codetype, c.indexdate
)
SELECT cohort, codetype,
       avg(CAST(count_distinct AS DOUBLE) / (1 + 12 * (year(last_obs) - year(first_obs)) + month(last_obs) - month(first_obs))) AS rate
FROM (SELECT *, freq AS count_distinct FROM per_case) GROUP BY cohort, codetype

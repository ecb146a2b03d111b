-- Adjusted p-values of every tested symptom code per study: Bonferroni, Holm, Hochberg, BH and BY.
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
, counts AS (
    SELECT study, medcodeid, count(DISTINCT patid) FILTER (WHERE arm = 'case') AS cases,
           count(DISTINCT patid) FILTER (WHERE arm = 'cont') AS conts
    FROM ev GROUP BY study, medcodeid
)
, tab AS (
    SELECT k.*, t.cases_total, t.conts_total,
           CAST(k.cases + t.cases_total + k.conts + t.conts_total AS DOUBLE) AS n,
           CAST(k.cases + t.cases_total AS DOUBLE) AS r1, CAST(k.conts + t.conts_total AS DOUBLE) AS r2,
           CAST(k.cases + k.conts AS DOUBLE) AS k1, CAST(t.cases_total + t.conts_total AS DOUBLE) AS k2
    FROM counts k JOIN totals t ON t.study = k.study
),
g AS (
    SELECT *, greatest(0.0, 2 * (
        CASE WHEN cases > 0 THEN cases * ln(cases / (r1 * k1 / n)) ELSE 0 END +
        CASE WHEN cases_total > 0 THEN cases_total * ln(cases_total / (r1 * k2 / n)) ELSE 0 END +
        CASE WHEN conts > 0 THEN conts * ln(conts / (r2 * k1 / n)) ELSE 0 END +
        CASE WHEN conts_total > 0 THEN conts_total * ln(conts_total / (r2 * k2 / n)) ELSE 0 END)) AS gstat,
        CAST(cases AS DOUBLE) / cases_total AS caseprop,
        CAST(conts AS DOUBLE) / conts_total AS contprop
    FROM tab
),
p AS (
    SELECT *, sqrt(gstat / 2) AS x,
           CASE WHEN conts = 0 THEN CAST('Infinity' AS DOUBLE) ELSE caseprop / contprop END AS ratio
    FROM g
),
tested AS (
    SELECT *, CASE WHEN x < 2
        THEN 1 - 2 * x * list_reduce(CAST(range(60, 0, -1) AS DOUBLE[]), lambda a, k: 1 + 2 * x * x * a / (2 * k + 1), 1.0) * exp(-x * x) / sqrt(pi())
        ELSE exp(-x * x) / (list_reduce(CAST(range(60, 0, -1) AS DOUBLE[]), lambda a, k: x + k / (2 * a), x) * sqrt(pi())) END AS pvalue
    FROM p
)
, ordered AS (
    SELECT study, medcodeid, pvalue, count(*) OVER (PARTITION BY study) AS n,
           row_number() OVER (PARTITION BY study ORDER BY pvalue, medcodeid) AS i
    FROM tested
),
methods AS (
    SELECT r.study, r.medcodeid, r.n, r.i, r.pvalue,
           least(1.0, r.n * r.pvalue) AS bonferroni,
           least(1.0, (SELECT max((s.n - s.i + 1) * s.pvalue) FROM ordered s WHERE s.study = r.study AND s.i <= r.i)) AS holm,
           least(1.0, (SELECT min((s.n - s.i + 1) * s.pvalue) FROM ordered s WHERE s.study = r.study AND s.i >= r.i)) AS hochberg,
           least(1.0, (SELECT min(s.n * s.pvalue / s.i) FROM ordered s WHERE s.study = r.study AND s.i >= r.i)) AS bh,
           (SELECT sum(1.0 / s.i) FROM ordered s WHERE s.study = r.study) AS h
    FROM ordered r
)
SELECT study, medcodeid, 'bonferroni' AS method, bonferroni AS padj FROM methods
UNION ALL SELECT study, medcodeid, 'holm', holm FROM methods
UNION ALL SELECT study, medcodeid, 'hochberg', hochberg FROM methods
UNION ALL SELECT study, medcodeid, 'BH', bh FROM methods
UNION ALL SELECT study, medcodeid, 'BY', least(1.0, bh * h) FROM methods

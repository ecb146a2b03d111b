-- Cases, controls and dropped patients per study, 50 asthma-only cases returned as controls elsewhere.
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
, studies AS (SELECT DISTINCT codetype AS study FROM cases),
types AS (SELECT patid, count(DISTINCT codetype) AS n, bool_or(codetype = 'asthma') AS has_asthma FROM cases GROUP BY patid),
donors AS (SELECT least(50, count(*)) AS d FROM types WHERE n = 1 AND has_asthma),
counted AS (
    SELECT s.study,
           (SELECT count(DISTINCT patid) FROM cases c WHERE c.codetype = s.study) AS cases,
           (SELECT count(DISTINCT patid) FROM cases c WHERE c.patid NOT IN (SELECT patid FROM cases x WHERE x.codetype = s.study))
             - CASE WHEN s.study <> 'asthma' THEN (SELECT d FROM donors) ELSE 0 END AS dropped,
           (SELECT count(*) FROM patient) AS everyone
    FROM studies s
)
SELECT study, cases, everyone - cases - dropped AS controls, dropped, everyone - dropped AS total FROM counted

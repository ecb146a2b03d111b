-- Incidence of each outcome disease after exposure to a study drug, against the drug's controls.
WITH cohort AS (
    -- Every patient for every study drug, labelled exposed (the substance) or Control, with exposure dates.
    WITH products AS (
        SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS prodcodeid, category AS substance
        FROM code_list WHERE list_name = 'exposure'
    ),
    ex AS (
        SELECT DISTINCT d.patid, d.prodcodeid, CASE WHEN regexp_full_match(trim(d.issuedate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(d.issuedate), '%d/%m/%Y') AS DATE) END AS issuedate, d.dosageid, d.quantity,
               d.quantunitid, d.duration, p.substance
        FROM drug_issue d JOIN products p ON p.prodcodeid = d.prodcodeid
    )
    , drugs AS (
        SELECT subcategory AS class, category AS substance, min(CASE WHEN regexp_full_match(trim(ref_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ref_date), '%d/%m/%Y') AS DATE) END) AS idate
        FROM code_list WHERE list_name = 'exposure' GROUP BY 1, 2
    ),
    fs AS (SELECT patid, substance, min(issuedate) AS first_sub FROM ex WHERE issuedate IS NOT NULL GROUP BY 1, 2),
    fc AS (
        SELECT fs.patid, dk.class, min(fs.first_sub) AS first_class
        FROM fs JOIN (SELECT DISTINCT class, substance FROM drugs) dk ON dk.substance = fs.substance
        GROUP BY 1, 2
    ),
    ci AS (SELECT class, min(idate) AS class_idate FROM drugs GROUP BY class),
    cohorts AS (
        SELECT p.patid, d.class, d.substance,
               CASE WHEN fs.first_sub IS NOT NULL THEN d.substance ELSE 'Control' END AS cohort,
               CASE WHEN fs.first_sub IS NOT NULL THEN fs.first_sub ELSE d.idate END AS substanceexposuredate,
               CASE WHEN fs.first_sub IS NOT NULL THEN fc.first_class ELSE ci.class_idate END AS classexposuredate
        FROM patient p CROSS JOIN drugs d
        LEFT JOIN ci ON ci.class IS NOT DISTINCT FROM d.class
        LEFT JOIN fs ON fs.patid = p.patid AND fs.substance = d.substance
        LEFT JOIN fc ON fc.patid = p.patid AND fc.class IS NOT DISTINCT FROM d.class
    )
    SELECT * FROM cohorts
),
base AS (
    -- Each patient's base date: the first diabetes diagnosis moved to a registration or study bound.
    WITH codes AS (
        SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid
        FROM code_list WHERE list_name = 'cohort' AND category = 'diabetes'
    ),
    events AS (
        SELECT patid, medcodeid, CASE WHEN regexp_full_match(trim(obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obsdate), '%d/%m/%Y') AS DATE) END AS d
        FROM observation WHERE medcodeid IN (SELECT medcodeid FROM codes)
    ),
    firsts AS (
        SELECT patid, d,
               row_number() OVER (PARTITION BY patid ORDER BY d ASC NULLS LAST, CAST(medcodeid AS VARCHAR)) AS rn
        FROM events
    ),
    p AS (SELECT patid, yob, CASE WHEN regexp_full_match(trim(regstartdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regstartdate), '%d/%m/%Y') AS DATE) END AS rs, CASE WHEN regexp_full_match(trim(regenddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regenddate), '%d/%m/%Y') AS DATE) END AS re FROM patient),
    flags AS (
        SELECT p.patid, p.yob, p.rs, p.re, f.d AS indexdate,
               p.rs < f.d AS rsd, (p.re IS NULL OR p.re > f.d) AS red,
               DATE '2000-01-01' < f.d AS sps, DATE '2019-12-31' > f.d AS spe
        FROM p LEFT JOIN firsts f ON f.patid = p.patid AND f.rn = 1
    ),
    tests AS (
        SELECT *, rsd AND red AND sps AND spe AS t1, red AND sps AND spe AS t2, sps AND spe AS t3, spe AS t4
        FROM flags
    )
    SELECT patid, yob, indexdate,
           CASE WHEN t1 IS NULL THEN NULL WHEN t1 THEN indexdate
                WHEN t2 IS NULL THEN NULL WHEN t2 THEN rs
                WHEN t3 IS NULL THEN NULL WHEN t3 THEN re
                WHEN t4 IS NULL THEN NULL WHEN t4 THEN DATE '2000-01-01'
                ELSE DATE '2019-12-31' END AS basedate
    FROM tests
),
diseases AS (
    SELECT DISTINCT category AS disease, replace(split_part(code, ' ', 1), '.', '') AS prefix FROM code_list WHERE list_name = 'outcome'
),
events AS (
    SELECT h.patid, d.disease, min(CASE WHEN regexp_full_match(trim(h.epistart), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(h.epistart), '%d/%m/%Y') AS DATE) END) AS event
    FROM hes_diagnosis h JOIN diseases d ON starts_with(replace(h.icd, '.', ''), d.prefix) GROUP BY 1, 2
),
persons AS (
    SELECT DISTINCT c.class, c.substance, c.patid, CASE WHEN c.cohort = 'Control' THEN 'control' ELSE 'exposed' END AS arm,
           CASE WHEN c.substanceexposuredate IS NOT NULL THEN greatest(c.substanceexposuredate, b.basedate) END AS entry,
           least(CASE WHEN regexp_full_match(trim(p.derived_ddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(p.derived_ddate), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(p.regenddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(p.regenddate), '%d/%m/%Y') AS DATE) END, DATE '2019-12-31') AS exit
    FROM cohort c JOIN base b ON b.patid = c.patid AND b.basedate IS NOT NULL JOIN patient p ON p.patid = c.patid
    WHERE c.patid IN (SELECT patid FROM linkage_eligibility WHERE hes_apc_e = '1')
),
followed AS (
    SELECT p.*, d.disease, e.event, least(coalesce(e.event, p.exit), p.exit) AS until
    FROM persons p CROSS JOIN (SELECT DISTINCT disease FROM diseases) d
    LEFT JOIN events e ON e.patid = p.patid AND e.disease IS NOT DISTINCT FROM d.disease
    WHERE p.exit > p.entry AND (e.event IS NULL OR e.event > p.entry)
)
SELECT class, substance, disease, arm, count(*) AS persons, count(*) FILTER (event <= exit) AS events,
       CAST(sum(date_diff('day', entry, until)) / 365.25 AS DOUBLE) AS person_years,
       CAST(1000 * count(*) FILTER (event <= exit) / (sum(date_diff('day', entry, until)) / 365.25) AS DOUBLE) AS rate
FROM followed GROUP BY class, substance, disease, arm

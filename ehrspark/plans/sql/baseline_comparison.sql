-- Exposed and control patients of every study drug compared on age and baseline covariates.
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
measured AS (
    -- Per patient with a base date: covariate means and smoking record count over ten calendar years up to it.
    WITH covcodes AS (
        SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid, category AS baseline FROM code_list WHERE list_name = 'covariate'
    ),
    cov AS (
        SELECT DISTINCT o.patid, o.medcodeid, CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END AS obsdate, o.value, o.numrangelow AS minval,
               o.numrangehigh AS maxval, o.numunitid, c.baseline
        FROM observation o JOIN covcodes c ON c.medcodeid = o.medcodeid
    )
    ,
    codes AS (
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
    , based AS (
        SELECT patid,
               CASE WHEN t1 IS NULL THEN NULL WHEN t1 THEN indexdate
                    WHEN t2 IS NULL THEN NULL WHEN t2 THEN rs
                    WHEN t3 IS NULL THEN NULL WHEN t3 THEN re
                    WHEN t4 IS NULL THEN NULL WHEN t4 THEN DATE '2000-01-01'
                    ELSE DATE '2019-12-31' END AS basedate
        FROM tests
    ),
    rec AS (
        SELECT c.patid, c.baseline, CASE WHEN regexp_full_match(trim(c.value), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(c.value) AS DOUBLE) END AS num
        FROM cov c JOIN based b ON b.patid = c.patid
        WHERE b.basedate IS NOT NULL AND c.obsdate IS NOT NULL AND c.obsdate <= b.basedate
          AND year(b.basedate) - year(c.obsdate) <= 10
    )
    SELECT b.patid,
           (SELECT avg(num) FROM rec WHERE rec.patid = b.patid AND baseline = 'sbp')::DOUBLE AS sbp,
           (SELECT avg(num) FROM rec WHERE rec.patid = b.patid AND baseline = 'hba1c')::DOUBLE AS hba1c,
           (SELECT avg(num) FROM rec WHERE rec.patid = b.patid AND baseline = 'bmi')::DOUBLE AS bmi,
           (SELECT avg(num) FROM rec WHERE rec.patid = b.patid AND baseline = 'cholesterol')::DOUBLE AS cholesterol,
           (SELECT count(*) FROM rec WHERE rec.patid = b.patid AND baseline = 'smoking') AS smoking
    FROM based b WHERE b.basedate IS NOT NULL
),
long AS (
    SELECT DISTINCT patid, 'age' AS measure, CAST(year(basedate) - yob AS DOUBLE) AS v FROM base WHERE basedate IS NOT NULL
    UNION ALL SELECT DISTINCT patid, 'sbp', sbp FROM measured
    UNION ALL SELECT DISTINCT patid, 'hba1c', hba1c FROM measured
    UNION ALL SELECT DISTINCT patid, 'bmi', bmi FROM measured
    UNION ALL SELECT DISTINCT patid, 'cholesterol', cholesterol FROM measured
    UNION ALL SELECT DISTINCT patid, 'smoking', CAST(smoking AS DOUBLE) FROM measured
),
arms AS (
    SELECT c.class, c.substance, l.measure,
           CASE WHEN c.cohort <> 'Control' THEN l.v END AS e, CASE WHEN c.cohort = 'Control' THEN l.v END AS k
    FROM (SELECT DISTINCT * FROM cohort) c JOIN long l ON l.patid = c.patid
)
SELECT class, substance, measure, count(e) AS exposed_n, avg(e) AS exposed_mean, count(k) AS control_n, avg(k) AS control_mean,
       (avg(e) - avg(k)) / nullif(sqrt((var_samp(e) + var_samp(k)) / 2), 0) AS smd
FROM arms GROUP BY class, substance, measure

-- Row counts of the six tables of the drug-exposure study run.
SELECT 'drug_exposures' AS table_name, count(*) AS row_count FROM (
        -- Distinct drug issues of the study products, tagged with their substance.
        WITH products AS (
            SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS prodcodeid, category AS substance
            FROM code_list WHERE list_name = 'exposure'
        ),
        ex AS (
            SELECT DISTINCT d.patid, d.prodcodeid, CASE WHEN regexp_full_match(trim(d.issuedate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(d.issuedate), '%d/%m/%Y') AS DATE) END AS issuedate, d.dosageid, d.quantity,
                   d.quantunitid, d.duration, p.substance
            FROM drug_issue d JOIN products p ON p.prodcodeid = d.prodcodeid
        )
        SELECT * FROM ex
    )
UNION ALL
SELECT 'diagnosis_index' AS table_name, count(*) AS row_count FROM (
        -- Every patient's first diabetes diagnosis with strict checks against registration and the
        -- study period 2000-01-01 to 2019-12-31.
        WITH codes AS (
            SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid
            FROM code_list WHERE list_name = 'cohort' AND category = 'diabetes'
        ),
        events AS (
            SELECT patid, medcodeid, CASE WHEN regexp_full_match(trim(obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obsdate), '%d/%m/%Y') AS DATE) END AS d
            FROM observation WHERE medcodeid IN (SELECT medcodeid FROM codes)
        ),
        firsts AS (
            SELECT patid, d, CAST(medcodeid AS VARCHAR) AS code,
                   row_number() OVER (PARTITION BY patid ORDER BY d ASC NULLS LAST, CAST(medcodeid AS VARCHAR)) AS rn
            FROM events
        ),
        p AS (SELECT patid, yob, CASE WHEN regexp_full_match(trim(regstartdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regstartdate), '%d/%m/%Y') AS DATE) END AS rs, CASE WHEN regexp_full_match(trim(regenddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regenddate), '%d/%m/%Y') AS DATE) END AS re FROM patient)
        SELECT p.patid, p.yob, f.code AS indexcode, p.rs AS regstartdate, p.re AS regenddate,
               DATE '2000-01-01' AS studystartdate, DATE '2019-12-31' AS studyenddate, f.d AS indexdate,
               p.rs < f.d AS rsd, (p.re IS NULL OR p.re > f.d) AS red,
               DATE '2000-01-01' < f.d AS sps, DATE '2019-12-31' > f.d AS spe
        FROM p LEFT JOIN firsts f ON f.patid = p.patid AND f.rn = 1
    )
UNION ALL
SELECT 'baseline_dates' AS table_name, count(*) AS row_count FROM (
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
    )
UNION ALL
SELECT 'master_patient_index' AS table_name, count(*) AS row_count FROM (
        -- Patient index: registration, death, index and base dates per patient and exposed substance.
        WITH products AS (
            SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS prodcodeid, category AS substance
            FROM code_list WHERE list_name = 'exposure'
        ),
        ex AS (
            SELECT DISTINCT d.patid, d.prodcodeid, CASE WHEN regexp_full_match(trim(d.issuedate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(d.issuedate), '%d/%m/%Y') AS DATE) END AS issuedate, d.dosageid, d.quantity,
                   d.quantunitid, d.duration, p.substance
            FROM drug_issue d JOIN products p ON p.prodcodeid = d.prodcodeid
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
            SELECT patid, indexdate,
                   CASE WHEN t1 IS NULL THEN NULL WHEN t1 THEN indexdate
                        WHEN t2 IS NULL THEN NULL WHEN t2 THEN rs
                        WHEN t3 IS NULL THEN NULL WHEN t3 THEN re
                        WHEN t4 IS NULL THEN NULL WHEN t4 THEN DATE '2000-01-01'
                        ELSE DATE '2019-12-31' END AS basedate
            FROM tests
        ),
        subs AS (SELECT DISTINCT patid, substance FROM ex)
        SELECT pt.patid AS p_patid, pt.yob, s.patid AS t_patid, s.substance,
               CASE WHEN pt.patid IN (SELECT patid FROM hes_diagnosis) THEN 'Y' ELSE 'N' END AS hes_record,
               CASE WHEN regexp_full_match(trim(pt.regstartdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(pt.regstartdate), '%d/%m/%Y') AS DATE) END AS regstart, CASE WHEN regexp_full_match(trim(pt.regenddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(pt.regenddate), '%d/%m/%Y') AS DATE) END AS regend,
               CASE WHEN regexp_full_match(trim(pt.derived_ddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(pt.derived_ddate), '%d/%m/%Y') AS DATE) END AS ddderived, CASE WHEN regexp_full_match(trim(pt.emis_ddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(pt.emis_ddate), '%d/%m/%Y') AS DATE) END AS ddemis,
               b.indexdate, b.basedate
        FROM based b JOIN patient pt ON pt.patid = b.patid
        LEFT JOIN subs s ON s.patid = pt.patid
    )
UNION ALL
SELECT 'outcome_events' AS table_name, count(*) AS row_count FROM (
        -- Hospital diagnoses whose dotless ICD code is LIKE an outcome prefix, one row per matching pattern.
        WITH patterns AS (
            SELECT DISTINCT replace(CASE WHEN strpos(code, ' ') > 0 THEN substr(code, 1, strpos(code, ' ') - 1) ELSE code END, '.', '') || '%' AS baitcode
            FROM code_list WHERE list_name = 'outcome'
        )
        SELECT h.patid, h.spno, h.epikey, CASE WHEN regexp_full_match(trim(h.epistart), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(h.epistart), '%d/%m/%Y') AS DATE) END AS epistart, h.icd, h.d_order,
               replace(h.icd, '.', '') AS matchcode, p.baitcode
        FROM hes_diagnosis h JOIN patterns p ON replace(h.icd, '.', '') LIKE p.baitcode
    )
UNION ALL
SELECT 'exposure_cohorts' AS table_name, count(*) AS row_count FROM (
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
    )

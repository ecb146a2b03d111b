-- Row counts of the five common-data-model tables.
SELECT 'person' AS table_name, count(*) AS row_count FROM (
        -- Person table: diagnosed patients with a linkage row whose first diagnosis is on or after 15 June of yob.
        WITH codes AS (
            SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid FROM code_list WHERE list_name = 'cohort' AND category = 'diabetes'
        ),
        diag AS (
            SELECT patid, min(CASE WHEN regexp_full_match(trim(obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obsdate), '%d/%m/%Y') AS DATE) END) AS date_diag FROM observation
            WHERE medcodeid IN (SELECT medcodeid FROM codes) GROUP BY patid
        ),
        death AS (SELECT patid, min(CASE WHEN regexp_full_match(trim(dod), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(dod), '%d/%m/%Y') AS DATE) END) AS date_of_death FROM death_registration GROUP BY patid)
        SELECT p.patid AS person_id, make_date(p.yob, 6, 15) AS date_of_birth, de.date_of_death, d.date_diag,
               2 AS dm_type, 2 AS true_diag, 'Unknown' AS ethnicity, l.e2019_imd_5 AS ses
        FROM patient p
        JOIN diag d ON d.patid = p.patid
        JOIN linkage_eligibility l ON l.patid = p.patid
        LEFT JOIN death de ON de.patid = p.patid
        WHERE d.date_diag IS NOT NULL AND d.date_diag >= make_date(p.yob, 6, 15)
    )
UNION ALL
SELECT 'observation_periods' AS table_name, count(*) AS row_count FROM (
        -- Observation periods per patient from registration, measurement records, drug issues and admissions.
        WITH mcodes AS (SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid FROM code_list WHERE list_name = 'measurement')
        SELECT patid AS person_id, CASE WHEN regexp_full_match(trim(regstartdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regstartdate), '%d/%m/%Y') AS DATE) END AS observation_period_start_date,
               CASE WHEN regexp_full_match(trim(regenddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regenddate), '%d/%m/%Y') AS DATE) END AS observation_period_end_date, 'OTHER' AS source
        FROM patient
        UNION ALL
        SELECT patid, min(CASE WHEN regexp_full_match(trim(obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obsdate), '%d/%m/%Y') AS DATE) END), max(CASE WHEN regexp_full_match(trim(obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(obsdate), '%d/%m/%Y') AS DATE) END), 'ROUTINE_OBS'
        FROM observation WHERE medcodeid IN (SELECT medcodeid FROM mcodes) GROUP BY patid
        UNION ALL
        SELECT patid, min(CASE WHEN regexp_full_match(trim(issuedate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(issuedate), '%d/%m/%Y') AS DATE) END), max(CASE WHEN regexp_full_match(trim(issuedate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(issuedate), '%d/%m/%Y') AS DATE) END), 'DRUGS' FROM drug_issue GROUP BY patid
        UNION ALL
        SELECT patid, min(CASE WHEN regexp_full_match(trim(admidate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(admidate), '%d/%m/%Y') AS DATE) END), max(CASE WHEN regexp_full_match(trim(admidate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(admidate), '%d/%m/%Y') AS DATE) END), 'HOSP_AD' FROM hes_diagnosis GROUP BY patid
    )
UNION ALL
SELECT 'measurements' AS table_name, count(*) AS row_count FROM (
        -- Measurement-list observations with a number or a category, dated within registration.
        WITH codes AS (
            SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid, subcategory AS category
            FROM code_list WHERE list_name = 'measurement'
        ),
        obs AS (
            SELECT o.patid, o.medcodeid, CASE WHEN regexp_full_match(trim(o.obsdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(o.obsdate), '%d/%m/%Y') AS DATE) END AS obsdate, CASE WHEN regexp_full_match(trim(o.value), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(o.value) AS DOUBLE) END AS number, c.category
            FROM observation o JOIN codes c ON c.medcodeid = o.medcodeid
        ),
        reg AS (SELECT patid, CASE WHEN regexp_full_match(trim(regstartdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regstartdate), '%d/%m/%Y') AS DATE) END AS rs, CASE WHEN regexp_full_match(trim(regenddate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(regenddate), '%d/%m/%Y') AS DATE) END AS re FROM patient),
        kept AS (
            SELECT DISTINCT o.patid, o.medcodeid, o.obsdate, o.number, o.category
            FROM obs o JOIN reg r ON r.patid = o.patid
            WHERE o.obsdate IS NOT NULL AND r.rs IS NOT NULL AND r.rs <= o.obsdate
              AND (r.re IS NULL OR o.obsdate <= r.re)
        )
        SELECT patid AS person_id, medcodeid AS measurement_id, obsdate AS measurement_date,
               CAST(CASE WHEN category IS NULL THEN number END AS DOUBLE) AS value_as_number,
               category AS value_as_category
        FROM kept WHERE number IS NOT NULL OR category IS NOT NULL
    )
UNION ALL
SELECT 'conditions' AS table_name, count(*) AS row_count FROM (
        -- First admission per patient and ICD code (type 6) plus underlying (1) and further (2) causes of death.
        WITH deaths AS (SELECT DISTINCT * FROM death_registration),
        causes AS (
            SELECT patid, CASE WHEN regexp_full_match(trim(dod), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(dod), '%d/%m/%Y') AS DATE) END AS dod, unnest([cause, cause1, cause2, cause3, cause4, cause5, cause6, cause7, cause8,
                                                 cause9, cause10, cause11, cause12, cause13, cause14, cause15]) AS code,
                   unnest(['1', '2', '2', '2', '2', '2', '2', '2', '2', '2', '2', '2', '2', '2', '2', '2']) AS ctype
            FROM deaths
        )
        SELECT patid AS person_id, min(CASE WHEN regexp_full_match(trim(admidate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(admidate), '%d/%m/%Y') AS DATE) END) AS condition_start_date, icd AS icd10_code, '6' AS condition_type
        FROM hes_diagnosis GROUP BY patid, icd
        UNION ALL
        SELECT patid, dod, code, ctype FROM causes WHERE dod IS NOT NULL AND code IS NOT NULL
    )
UNION ALL
SELECT 'drug_eras' AS table_name, count(*) AS row_count FROM (
        -- Drug eras: issue periods collapsed to first and last issue with ATC code, moiety and MG daily dose.
        WITH products AS (
            SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS prodcodeid, category AS substance
            FROM code_list WHERE list_name = 'exposure'
        ),
        ex AS (
            SELECT DISTINCT d.patid, d.prodcodeid, CASE WHEN regexp_full_match(trim(d.issuedate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(d.issuedate), '%d/%m/%Y') AS DATE) END AS issuedate, d.dosageid, d.quantity,
                   d.quantunitid, d.duration, p.substance
            FROM drug_issue d JOIN products p ON p.prodcodeid = d.prodcodeid
        )
        , dated AS (SELECT patid, prodcodeid, dosageid, issuedate FROM ex WHERE issuedate IS NOT NULL),
        numbered AS (
            SELECT *, row_number() OVER w AS rn, lag(issuedate) OVER w AS previssue
            FROM dated WINDOW w AS (PARTITION BY patid, prodcodeid, dosageid ORDER BY issuedate)
        ),
        gaps AS (
            SELECT *, CASE WHEN rn = 1 THEN 0
                           ELSE 12 * (year(issuedate) - year(previssue)) + month(issuedate) - month(previssue) END AS monthdiff
            FROM numbered
        ),
        periods AS (
            SELECT patid, prodcodeid, dosageid, issuedate, CAST(rn AS INTEGER) AS rn, previssue,
                   CAST(monthdiff AS INTEGER) AS monthdiff,
                   CAST(sum(CASE WHEN monthdiff > 3 THEN 1 ELSE 0 END) OVER (
                       PARTITION BY patid, prodcodeid, dosageid ORDER BY issuedate
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS period_group
            FROM gaps
        )
        SELECT p.patid AS patient_id, min(p.issuedate) AS drug_era_start_date, max(p.issuedate) AS drug_era_end_date,
               pd.atc AS atc_code, pd.moiety AS drug_name,
               CAST(CASE WHEN dl.dose_unit = 'MG' THEN dl.daily_dose END AS DOUBLE) AS daily_dose
        FROM periods p
        JOIN dosage_lookup dl ON dl.dosageid = p.dosageid
        JOIN product_dictionary pd ON pd.prodcodeid = p.prodcodeid
        GROUP BY p.patid, pd.atc, pd.moiety, pd.termfromemis, dl.dosage_text, dl.daily_dose, dl.dose_unit, p.period_group
    )

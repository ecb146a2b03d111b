-- Patients and days of overlap for every pair of study drugs, from the days each drug covers.
WITH eras AS (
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
),
days AS (
    SELECT DISTINCT patient_id, drug_name, CAST(unnest(generate_series(drug_era_start_date, drug_era_end_date, INTERVAL 1 DAY)) AS DATE) AS day
    FROM eras WHERE drug_name IS NOT NULL
)
SELECT a.drug_name AS drug_a, b.drug_name AS drug_b, count(DISTINCT a.patient_id) AS patients, count(*) AS days, min(a.day) AS first_day
FROM days a JOIN days b ON b.patient_id = a.patient_id AND b.day = a.day AND a.drug_name < b.drug_name
GROUP BY 1, 2

-- Distinct patients per drug class and cohort label, by substance and with substances collapsed to the class.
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
, by_class AS (
    SELECT patid, class,
           CASE WHEN bool_or(cohort <> 'Control') THEN class ELSE 'Control' END AS cohort
    FROM cohorts GROUP BY patid, class
)
SELECT 'substance' AS level, class, cohort, count(DISTINCT patid) AS patients FROM cohorts GROUP BY class, cohort
UNION ALL
SELECT 'class' AS level, class, cohort, count(DISTINCT patid) AS patients FROM by_class GROUP BY class, cohort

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

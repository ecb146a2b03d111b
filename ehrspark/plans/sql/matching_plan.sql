-- Linkage-eligible mouth ulcer cases and candidate pool per (region, yob, gender) stratum.
WITH reg AS (SELECT pracid, min(region) AS region FROM practice WHERE region IS NOT NULL GROUP BY pracid),
elig AS (
    SELECT p.patid, p.gender, p.yob, p.pracid, r.region
    FROM patient p JOIN reg r ON r.pracid = p.pracid
    WHERE p.acceptable = 1 AND p.patid IN (
        SELECT patid FROM linkage_eligibility
        WHERE hes_apc_e = '1' AND ons_death_e = '1' AND lsoa_e = '1' AND hes_op_e = '1' AND hes_ae_e = '1')
),
codes AS (SELECT DISTINCT CASE WHEN CAST(TRY_CAST(code AS BIGINT) AS VARCHAR) = code THEN TRY_CAST(code AS BIGINT) END AS medcodeid FROM code_list WHERE list_name = 'cohort' AND category = 'mouth_ulcer'),
casepat AS (SELECT DISTINCT patid FROM observation WHERE medcodeid IN (SELECT medcodeid FROM codes)),
cases AS (SELECT * FROM elig WHERE patid IN (SELECT patid FROM casepat)),
cands AS (SELECT * FROM elig WHERE patid NOT IN (SELECT patid FROM casepat))
SELECT c.region, c.yob, c.gender, count(*) AS cases,
       (SELECT count(*) FROM cands k WHERE k.region = c.region AND k.yob = c.yob AND k.gender = c.gender) AS pool
FROM cases c GROUP BY c.region, c.yob, c.gender

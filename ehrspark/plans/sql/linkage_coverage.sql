-- Number of patients found in each linked data source.
SELECT 'patients' AS source, count(DISTINCT patid) AS patients FROM patient
UNION ALL
SELECT 'hes', count(DISTINCT patid) FROM patient WHERE patid IN (SELECT patid FROM hes_diagnosis)
UNION ALL
SELECT 'death', count(DISTINCT patid) FROM patient WHERE patid IN (SELECT patid FROM death_registration)
UNION ALL
SELECT 'imd', count(DISTINCT patid) FROM patient
WHERE patid IN (SELECT patid FROM linkage_eligibility WHERE e2019_imd_5 IS NOT NULL)

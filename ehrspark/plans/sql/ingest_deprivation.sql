-- Deprivation quintile of each research-acceptable patient.
SELECT patid, pracid, e2019_imd_5 FROM linkage_eligibility
WHERE patid IN (SELECT patid FROM patient WHERE acceptable = 1)

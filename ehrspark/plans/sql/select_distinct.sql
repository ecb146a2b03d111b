-- Distinct practice, gender and birth-year combinations of research-acceptable patients.
SELECT DISTINCT pracid, gender, yob FROM patient WHERE acceptable = 1

-- The stays of both record systems.
SELECT 'current' AS source, * FROM patient_hospital_admissions
UNION ALL BY NAME
SELECT 'legacy' AS source, * FROM legacy_admissions

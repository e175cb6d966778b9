-- Distinct doses per date and therapeutic class.
SELECT start_datetime::DATE AS date, drug_therapeutic_class_name AS drug_class, count(*) AS doses
FROM (SELECT DISTINCT * FROM patient_medication_admins WHERE project_id IS NOT NULL AND start_datetime IS NOT NULL) d
LEFT JOIN (SELECT DISTINCT drug_code, drug_therapeutic_class_name FROM ($clean_orders)) c
    ON c.drug_code IS NOT DISTINCT FROM d.drug_code
GROUP BY ALL

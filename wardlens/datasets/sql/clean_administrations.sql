-- Doses, once for each way in which the orders classify their drug.
SELECT d.*, c.* EXCLUDE (drug_code), start_datetime::DATE AS start_date,
       date_trunc('month', start_datetime)::DATE AS start_year_month,
       date_trunc('week', start_datetime)::DATE AS first_day_of_week
FROM patient_medication_admins d
LEFT JOIN (
    SELECT DISTINCT drug_code, drug_therapeutic_class_name, drug_pharmaceutical_class_name,
           drug_pharmaceutical_subclass_name
    FROM ($clean_orders)
) c ON c.drug_code IS NOT DISTINCT FROM d.drug_code
WHERE project_id IS NOT NULL AND start_datetime IS NOT NULL

-- Hospital days of patients up to 25, once for each order written that day.
WITH surgery AS (
    SELECT adms_id,
           CASE WHEN bool_and(number_of_procedures IS NOT NULL) THEN sum(number_of_procedures) END AS performed
    FROM ($admission_theatre)
    GROUP BY adms_id
)
SELECT d.adms_id, date, d.project_id, patient_class, tfc_name, start_datetime_adms, end_datetime_adms,
       o.start_datetime AS start_datetime_meds, drug_code, drug_therapeutic_class_name, admins_this_period,
       count(o.start_datetime) OVER (PARTITION BY d.adms_id) = 0 AS adm_no_drugs,
       coalesce(performed, 0)::BIGINT AS theatre_performed_per_adms,
       coalesce(performed, 0) > 0 AS theatre_procedure_ever, sex, age_years
FROM ($linkable_days) d
LEFT JOIN ($eligible_orders) o ON o.project_id = d.project_id AND o.start_date = d.date
LEFT JOIN surgery s ON s.adms_id = d.adms_id
WHERE age_years <= 25

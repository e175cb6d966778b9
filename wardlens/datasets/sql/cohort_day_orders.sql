-- The cohort's hospital days, once for each order written that day, with stay and drug described in full.
SELECT adms_id, date, c.project_id, c.patient_class, c.tfc_name, directorate, d.admission_type, d.admission_source,
       principal_problem, start_datetime_adms, end_datetime_adms, c.hosp_days_adms, c.original_end_date,
       o.start_datetime AS start_datetime_meds, drug_code, drug_name, drug_therapeutic_class_name,
       drug_pharmaceutical_class_name, drug_pharmaceutical_subclass_name, admins_this_period,
       count(o.start_datetime) OVER (PARTITION BY adms_id) = 0 AS adm_no_drugs,
       theatre_performed_per_adms, theatre_procedure_ever, sex, age_years
FROM ($study_cohort) c
JOIN ($patient_day_spine) d USING (adms_id)
LEFT JOIN ($eligible_orders) o ON o.project_id = c.project_id AND o.start_date = d.date

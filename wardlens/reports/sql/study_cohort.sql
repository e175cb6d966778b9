-- Day cases and inpatients admitted in the study window.
SELECT adms_id, project_id, patient_class, tfc_name, start_datetime_adms, end_datetime_adms, original_end_date,
       hosp_days_adms, sex, age_years, admission_type, admission_source, theatre_performed_per_adms,
       theatre_procedure_ever, total_drugs_ordered, total_drugs_admin, covid,
       year(start_datetime_adms)::INT AS start_year, week(start_datetime_adms)::INT AS start_week,
       end_datetime_adms <= TIMESTAMP '2020-09-06' AS discharged,
       CASE WHEN discharged THEN year(end_datetime_adms)::INT END AS end_year,
       CASE WHEN discharged THEN week(end_datetime_adms)::INT END AS end_week
FROM ($admission_facts)
WHERE patient_class IS NOT NULL AND start_datetime_adms BETWEEN TIMESTAMP '2019-04-23' AND TIMESTAMP '2020-09-06'

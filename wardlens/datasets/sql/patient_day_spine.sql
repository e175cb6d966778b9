-- One row per cleaned stay and day in hospital.
WITH spans AS (
    SELECT *, coalesce(original_end_date, max(start_date) OVER ()) AS last_day FROM ($clean_admissions)
)
SELECT adms_id, unnest(generate_series(start_date, last_day, INTERVAL 1 DAY))::DATE AS date, project_id,
       encounter_key, start_datetime, end_datetime, original_end_date, hosp_days_adms, patient_class,
       tfc_code, tfc_name, directorate, admission_type, admission_source, principal_problem
FROM spans

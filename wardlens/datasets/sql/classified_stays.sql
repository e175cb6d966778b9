-- Accepted admissions, closed and classed, with their first specialty and whether they are false starts.
WITH accepted AS (
    SELECT * REPLACE (coalesce(end_datetime, max(end_datetime) OVER ()) AS end_datetime),
           start_datetime::DATE AS start_date, a.end_datetime::DATE AS original_end_date
    FROM patient_hospital_admissions a
    WHERE project_id IS NOT NULL AND start_datetime IS NOT NULL
), first_episodes AS (
    SELECT * FROM patient_episodes
    WHERE project_id IS NOT NULL AND start_datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_id, encounter_key ORDER BY start_datetime, src_row) = 1
)
SELECT a.src_row AS adms_id, a.project_id, a.encounter_key, a.start_datetime, a.end_datetime, start_date,
       original_end_date, (a.end_datetime::DATE - start_date + 1)::INT AS hosp_days_adms,
       CASE WHEN hosp_days_adms = 1 THEN 'Day Case' WHEN hosp_days_adms > 1 THEN 'Inpatient' END AS patient_class,
       a.patient_class AS patient_class_booked, admission_type, admission_source, principal_problem,
       tfc_code, tfc_name, directorate, count(*) OVER (PARTITION BY a.project_id) AS number_of_stays,
       count(*) OVER (PARTITION BY a.project_id, start_date) > 1
           AND coalesce(a.end_datetime < a.start_datetime + INTERVAL 60 MINUTE, false) AS is_false_start
FROM accepted a
LEFT JOIN first_episodes e ON e.project_id = a.project_id AND e.encounter_key IS NOT DISTINCT FROM a.encounter_key

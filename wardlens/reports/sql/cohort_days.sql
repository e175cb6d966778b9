-- The hospital days of the cohort's stays.
SELECT date, date_trunc('week', date)::DATE AS week_start, c.patient_class, c.tfc_name, end_datetime_adms
FROM ($study_cohort) c
JOIN ($patient_day_spine) USING (adms_id)

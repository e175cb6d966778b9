-- The distinct stays of each record system, classed by their dates.
SELECT source, start_datetime::DATE AS start_date, end_datetime::DATE AS end_date,
       CASE WHEN end_date = start_date THEN 'Day Case' ELSE 'Inpatient' END AS patient_class
FROM (SELECT DISTINCT source, project_id, start_datetime, end_datetime FROM ($union_admission_systems))
WHERE project_id IS NOT NULL AND start_datetime IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)

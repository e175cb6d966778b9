-- The start and the end of each stay as rows.
SELECT src_row AS adms_id, unnest(['start_date', 'end_date']) AS type,
       unnest([start_datetime, end_datetime])::DATE AS date, project_id, hospital_service
FROM patient_hospital_admissions
WHERE project_id IS NOT NULL AND start_datetime IS NOT NULL

-- Admissions per service in the seven days centred on each date.
SELECT hospital_service, date, count(*) AS admissions, count(*) / 7 AS daily_mean
FROM (
    SELECT hospital_service, start_datetime::DATE + unnest(range(-3, 4))::INT AS date
    FROM patient_hospital_admissions
    WHERE project_id IS NOT NULL AND start_datetime IS NOT NULL
)
GROUP BY ALL

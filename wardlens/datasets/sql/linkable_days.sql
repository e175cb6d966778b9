-- Patient-days with all but the twenty largest specialties pooled, and with the patient's sex and age.
WITH spine AS ($patient_day_spine),
specialties AS (
    SELECT tfc_name, rank() OVER (ORDER BY count(DISTINCT adms_id) DESC) AS place FROM spine GROUP BY tfc_name
)
SELECT d.* EXCLUDE (tfc_name, start_datetime, end_datetime),
       CASE WHEN place <= 20 THEN d.tfc_name ELSE 'Other/missing' END AS tfc_name,
       start_datetime AS start_datetime_adms, end_datetime AS end_datetime_adms, sex,
       CASE WHEN start_datetime::DATE < date_of_birth THEN 0
            ELSE (start_datetime::DATE - date_of_birth) / 365.25::DOUBLE END AS age_years
FROM spine d
JOIN specialties s ON s.tfc_name IS NOT DISTINCT FROM d.tfc_name
LEFT JOIN patient_demographics p ON p.project_id = d.project_id

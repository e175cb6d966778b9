-- Each operation against all antimicrobial doses of its patient.
WITH operations AS (
    SELECT DISTINCT project_id, start_datetime, end_datetime
    FROM ($clean_theatre)
    WHERE procedure_cancelled = 0 AND procedure_not_performed = 0 AND procedure_length > 0
), doses AS (
    SELECT DISTINCT project_id, drug_code, start_datetime AS given
    FROM patient_medication_admins
    WHERE drug_code IN (SELECT drug_code FROM patient_medication_orders WHERE drug_therapeutic_class_name = 'Infection')
)
SELECT project_id, start_datetime, end_datetime, start_datetime >= DATE '2020-03-23' AS covid,
       max(given) FILTER (given BETWEEN start_datetime - INTERVAL 24 HOUR AND start_datetime) AS last_dose_before,
       CASE WHEN last_dose_before >= start_datetime - INTERVAL 60 MINUTE THEN 'on_time'
            WHEN last_dose_before IS NOT NULL THEN 'early'
            WHEN count(*) FILTER (given > start_datetime AND given <= end_datetime) > 0 THEN 'late'
            ELSE 'none' END AS timing,
       count(*) FILTER (given > end_datetime AND given <= end_datetime + INTERVAL 72 HOUR) AS doses_after,
       count(*) FILTER (given > end_datetime + INTERVAL 24 HOUR AND given <= end_datetime + INTERVAL 72 HOUR) > 0
           AS prolonged
FROM operations
LEFT JOIN doses USING (project_id)
GROUP BY project_id, start_datetime, end_datetime

-- Each cleaned stay with its patient's records of the 90 dates before it.
WITH cleaned AS ($clean_admissions), records AS (
    SELECT project_id, start_date AS date, 'stay' AS kind, NULL::VARCHAR AS drug_code FROM cleaned
    UNION ALL
    SELECT project_id, start_date, 'operation', NULL
    FROM ($clean_theatre) WHERE procedure_cancelled = 0 AND procedure_not_performed = 0
    UNION ALL
    SELECT project_id, start_datetime::DATE, 'dose', drug_code FROM patient_medication_admins
    UNION ALL
    SELECT DISTINCT project_id, date, 'bed', NULL FROM ($patient_day_spine)
), discharges AS (
    SELECT project_id, original_end_date AS date FROM cleaned WHERE end_datetime >= start_datetime
    UNION ALL
    SELECT project_id, end_datetime::DATE FROM legacy_admissions WHERE end_datetime >= start_datetime
)
SELECT s.adms_id, s.project_id, s.start_date >= DATE '2020-03-23' AS covid,
       count(*) FILTER (kind = 'stay') AS prior_stays,
       count(*) FILTER (kind = 'operation') AS prior_operations,
       count(*) FILTER (kind = 'dose') AS prior_doses,
       count(DISTINCT drug_code) AS prior_drugs,
       (count(*) FILTER (kind = 'bed'))::INT AS prior_hospital_days,
       (s.start_date - (SELECT max(d.date) FROM discharges d WHERE d.project_id = s.project_id AND d.date < s.start_date)
       )::INT AS days_since_discharge,
       s.start_date - 90 >= DATE '2019-04-19' AS full_look_back
FROM cleaned s
LEFT JOIN records r ON r.project_id = s.project_id AND r.date BETWEEN s.start_date - 90 AND s.start_date - 1
GROUP BY s.adms_id, s.project_id, s.start_date

-- The doses that lie within each cleaned stay.
SELECT adms_id, count(*) AS doses, count(DISTINCT d.start_datetime::DATE) AS dosed_days,
       min(d.start_datetime) AS first_dose, max(d.start_datetime) AS last_dose
FROM patient_medication_admins d
JOIN ($clean_admissions) s
    ON s.project_id = d.project_id AND d.start_datetime BETWEEN s.start_datetime AND s.end_datetime
GROUP BY adms_id

-- Antimicrobial doses grouped into courses by gaps of over 48 hours.
WITH given AS (
    SELECT project_id, drug_code, start_datetime AS moment,
           coalesce(moment > lag(moment) OVER (PARTITION BY project_id, drug_code ORDER BY moment)
                             + INTERVAL 48 HOUR, true) AS begins
    FROM patient_medication_admins
    WHERE project_id IS NOT NULL AND start_datetime IS NOT NULL
        AND drug_code IN (SELECT drug_code FROM patient_medication_orders
                          WHERE drug_therapeutic_class_name = 'Infection')
)
SELECT project_id, drug_code, min(moment) AS first_dose, max(moment) AS last_dose, count(*) AS doses,
       last_dose >= first_dose + INTERVAL 72 HOUR AS needs_review
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY project_id, drug_code ORDER BY moment) AS course FROM given)
GROUP BY project_id, drug_code, course

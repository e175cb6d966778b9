-- The first dose within a day of each inpatient order.
SELECT o.project_id, o.drug_code, o.start_datetime AS order_start, min(d.start_datetime) AS first_dose,
       (epoch_us(first_dose) - epoch_us(o.start_datetime)) / 60e6 AS wait_minutes
FROM patient_medication_orders o
LEFT JOIN patient_medication_admins d
    ON d.project_id = o.project_id AND d.drug_code = o.drug_code
    AND d.start_datetime BETWEEN o.start_datetime AND o.start_datetime + INTERVAL 24 HOUR
WHERE medication_order_mode_name = 'Inpatient'
    AND o.project_id IS NOT NULL AND o.drug_code IS NOT NULL AND o.start_datetime IS NOT NULL
GROUP BY o.project_id, o.drug_code, o.start_datetime

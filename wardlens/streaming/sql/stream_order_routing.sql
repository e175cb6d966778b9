-- Orders per route and month.
SELECT CASE WHEN project_id IS NULL OR start_datetime IS NULL THEN 'rejected'
            WHEN drug_name IS NULL OR drug_name NOT IN (SELECT drug_name FROM ($clean_orders)) THEN 'denied'
            WHEN medication_order_mode_name IN ('Inpatient', 'Outpatient') THEN lower(medication_order_mode_name)
            ELSE 'other' END AS route,
       date_trunc('month', start_datetime)::DATE AS month_start, count(*) AS n_orders
FROM patient_medication_orders
GROUP BY 1, 2

-- Missing and distinct values in every column of the six extracts.
WITH records AS (
    SELECT 'patient_hospital_admissions' AS table_name, to_json(t) AS record FROM patient_hospital_admissions t
    UNION ALL SELECT 'patient_episodes', to_json(t) FROM patient_episodes t
    UNION ALL SELECT 'patient_medication_orders', to_json(t) FROM patient_medication_orders t
    UNION ALL SELECT 'patient_medication_admins', to_json(t) FROM patient_medication_admins t
    UNION ALL SELECT 'patient_theatre_list', to_json(t) FROM patient_theatre_list t
    UNION ALL SELECT 'patient_demographics', to_json(t) FROM patient_demographics t
), cells AS (
    SELECT table_name, column_name, data_type, record IS NOT NULL AS is_row, record ->> column_name AS value
    FROM information_schema.columns
    LEFT JOIN records USING (table_name)
    WHERE table_name LIKE 'patient_%'
)
SELECT table_name, column_name, count(*) FILTER (is_row) AS n_rows, n_rows - count(value) AS n_missing,
       count(DISTINCT value) + (n_missing > 0)::INT AS n_distinct,
       CASE WHEN data_type IN ('DATE', 'TIMESTAMP') THEN NULL
            WHEN column_name IN ('src_row', 'project_id', 'encounter_key') THEN NULL
            WHEN data_type = 'VARCHAR' THEN 'categorical'
            WHEN count(DISTINCT value) = 2 AND bool_and(value IN ('0', '1')) THEN 'dichotomous'
            WHEN count(DISTINCT value) < 10 THEN 'categorical'
            ELSE 'continuous' END AS kind
FROM cells
GROUP BY table_name, column_name, data_type

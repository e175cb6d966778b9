-- Each dose with the latest order for its patient and drug.
WITH given AS (
    SELECT project_id, drug_code, start_datetime AS dose_time, count(*) AS dose_rows
    FROM patient_medication_admins
    WHERE project_id IS NOT NULL AND drug_code IS NOT NULL AND start_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT g.*, o.start_datetime AS order_start, o.end_datetime AS order_end,
       CASE WHEN order_start IS NULL THEN 'no_order' WHEN order_end < dose_time THEN 'expired'
            ELSE 'covered' END AS status
FROM given g
LEFT JOIN patient_medication_orders o
    ON o.project_id = g.project_id AND o.drug_code = g.drug_code AND o.start_datetime <= dose_time
QUALIFY row_number() OVER (
    PARTITION BY g.project_id, g.drug_code, dose_time ORDER BY order_start DESC, order_end DESC NULLS FIRST) = 1

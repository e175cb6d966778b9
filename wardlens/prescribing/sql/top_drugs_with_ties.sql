-- The twenty most given drugs of each month.
SELECT date_trunc('month', start_datetime)::DATE AS month_start, drug_code, count(*) AS doses,
       count(DISTINCT project_id) AS patients, count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share,
       rank() OVER (PARTITION BY month_start ORDER BY count(*) DESC)::INT AS drug_rank
FROM patient_medication_admins
WHERE start_datetime IS NOT NULL
GROUP BY month_start, drug_code
QUALIFY drug_rank <= 20

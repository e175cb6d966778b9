-- Drugs given to one patient on one date at least five times.
WITH given AS (
    SELECT *, count(*) OVER (PARTITION BY drug_code) AS drug_days
    FROM (
        SELECT DISTINCT project_id, start_datetime::DATE AS date, drug_code
        FROM patient_medication_admins
        WHERE project_id IS NOT NULL AND drug_code IS NOT NULL AND start_datetime IS NOT NULL
    )
)
SELECT a.drug_code AS drug_code_a, b.drug_code AS drug_code_b, count(*) AS days_together,
       count(DISTINCT project_id) AS patients, a.drug_days AS days_a, b.drug_days AS days_b,
       count(*) * (SELECT count(DISTINCT (project_id, date)) FROM given) / (a.drug_days * b.drug_days) AS lift
FROM given a
JOIN given b USING (project_id, date)
WHERE a.drug_code < b.drug_code
GROUP BY a.drug_code, b.drug_code, a.drug_days, b.drug_days
HAVING count(*) >= 5

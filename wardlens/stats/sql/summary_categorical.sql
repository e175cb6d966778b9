-- Counts and percentages of admission categories per service and period.
WITH observed AS (
    SELECT hospital_service AS stratum, start_datetime >= TIMESTAMP '2020-03-23' AS later,
           unnest(['admission_type', 'admission_source', 'male']) AS variable,
           unnest([admission_type, admission_source, (sex = 'M')::VARCHAR]) AS value
    FROM patient_hospital_admissions
    LEFT JOIN patient_demographics USING (project_id)
    WHERE start_datetime IS NOT NULL
), levels AS (
    SELECT DISTINCT stratum, variable, CASE WHEN variable = 'male' THEN 'true' ELSE value END AS level FROM observed
)
SELECT l.stratum, l.variable, level, period, count(*) FILTER (value = level) AS n, count(o.variable) AS n_total,
       count(o.variable) - count(value) AS n_missing, 100 * n / nullif(count(value), 0) AS pct
FROM levels l
JOIN ($periods) p ON level IS NOT NULL
LEFT JOIN observed o ON o.stratum IS NOT DISTINCT FROM l.stratum AND o.variable = l.variable AND o.later = p.later
GROUP BY l.stratum, l.variable, level, period

-- Weekly bed days by admitting and treating specialty.
WITH treated AS (
    SELECT date, d.tfc_name AS admitting_tfc_name, e.tfc_name AS treating_tfc_name
    FROM ($patient_day_spine) d
    LEFT JOIN patient_episodes e
        ON e.project_id = d.project_id AND e.encounter_key IS NOT DISTINCT FROM d.encounter_key
        AND e.start_datetime::DATE <= d.date
    QUALIFY row_number() OVER (PARTITION BY adms_id, date ORDER BY e.start_datetime DESC, src_row DESC) = 1
)
SELECT date_trunc('week', date)::DATE AS week_start, admitting_tfc_name, treating_tfc_name, count(*) AS bed_days
FROM treated
GROUP BY ALL

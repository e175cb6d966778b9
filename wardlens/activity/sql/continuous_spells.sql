-- Each patient's stays merged wherever they touch.
WITH closed AS (
    SELECT src_row, project_id, start_datetime, end_datetime IS NULL AS is_open,
           coalesce(end_datetime, max(end_datetime) OVER ()) AS ended
    FROM patient_hospital_admissions
    WHERE project_id IS NOT NULL AND start_datetime IS NOT NULL
    QUALIFY ended >= start_datetime
), marked AS (
    SELECT *, coalesce(start_datetime > max(ended) OVER (
               PARTITION BY project_id ORDER BY start_datetime, src_row
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins
    FROM closed
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY project_id ORDER BY start_datetime, src_row) AS spell FROM marked
)
SELECT project_id, min(start_datetime) AS spell_start, max(ended) AS spell_end, count(*) AS stays,
       min(src_row) AS first_adms_id, (spell_end::DATE - spell_start::DATE)::INT AS nights, bool_or(is_open) AS is_open
FROM numbered
GROUP BY project_id, spell

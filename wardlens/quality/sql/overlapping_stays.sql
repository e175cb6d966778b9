-- Pairs of one patient's stays that overlap.
WITH stays AS ($clean_admissions)
SELECT a.adms_id AS adms_id_a, b.adms_id AS adms_id_b, a.project_id,
       greatest(a.start_datetime, b.start_datetime) AS overlap_start,
       least(a.end_datetime, b.end_datetime) AS overlap_end,
       (epoch_us(overlap_end) - epoch_us(overlap_start)) / 60e6 AS overlap_minutes,
       a.original_end_date IS NULL OR b.original_end_date IS NULL AS involves_open_stay
FROM stays a
JOIN stays b ON a.project_id = b.project_id AND a.adms_id < b.adms_id
WHERE overlap_start < overlap_end

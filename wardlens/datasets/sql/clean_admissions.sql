-- Stays without false starts, and without any copy of a stay that was entered twice.
SELECT * EXCLUDE (is_false_start)
FROM ($classified_stays)
WHERE NOT is_false_start
QUALIFY count(*) OVER (PARTITION BY project_id, start_date, original_end_date, tfc_name) = 1

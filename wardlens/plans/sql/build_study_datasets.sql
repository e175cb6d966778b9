-- Rows and patients in each dataset of the study.
SELECT 'clean_orders' AS dataset, count(*) AS row_count, count(DISTINCT project_id) AS patients FROM ($clean_orders)
UNION ALL SELECT 'clean_admissions', count(*), count(DISTINCT project_id) FROM ($clean_admissions)
UNION ALL SELECT 'patient_day_spine', count(*), count(DISTINCT project_id) FROM ($patient_day_spine)
UNION ALL SELECT 'clean_theatre', count(*), count(DISTINCT project_id) FROM ($clean_theatre)
UNION ALL SELECT 'clean_administrations', count(*), count(DISTINCT project_id) FROM ($clean_administrations)
UNION ALL SELECT 'occupancy_by_specialty', count(*), NULL FROM ($occupancy_by_specialty)
UNION ALL SELECT 'eligible_orders', count(*), count(DISTINCT project_id) FROM ($eligible_orders)
UNION ALL SELECT 'admission_theatre', count(*), count(DISTINCT project_id) FROM ($admission_theatre)
UNION ALL SELECT 'admission_day_orders', count(*), count(DISTINCT project_id) FROM ($admission_day_orders)
UNION ALL SELECT 'admission_facts', count(*), count(DISTINCT project_id) FROM ($admission_facts)
UNION ALL SELECT 'admission_administrations', count(*), count(DISTINCT project_id) FROM ($admission_administrations)
UNION ALL SELECT 'daily_administration_rate', count(*), NULL FROM ($daily_administration_rate)
UNION ALL SELECT 'therapeutic_class_dot', count(*), NULL FROM ($therapeutic_class_dot)
UNION ALL SELECT 'therapeutic_class_rate', count(*), NULL FROM ($therapeutic_class_rate)
UNION ALL SELECT 'pharmaceutical_class_dot', count(*), NULL FROM ($pharmaceutical_class_dot)

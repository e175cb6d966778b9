-- Every admission under the first rule that removes it.
WITH judged AS (
    SELECT a.project_id,
           CASE WHEN entry.adms_id IS NULL THEN 1
                WHEN is_false_start THEN 2
                WHEN stay.adms_id IS NULL THEN 3
                WHEN bedded.adms_id IS NULL THEN 4
                WHEN age_years IS NULL THEN 5
                WHEN age_years > 25 THEN 6
                WHEN stay.patient_class IS NULL THEN 7
                WHEN a.start_datetime NOT BETWEEN TIMESTAMP '2019-04-23' AND TIMESTAMP '2020-09-06' THEN 8
                ELSE 9 END AS reached
    FROM patient_hospital_admissions a
    LEFT JOIN ($classified_stays) entry ON entry.adms_id = src_row
    LEFT JOIN ($clean_admissions) stay ON stay.adms_id = src_row
    LEFT JOIN (SELECT DISTINCT adms_id, age_years FROM ($linkable_days)) bedded ON bedded.adms_id = src_row
)
SELECT step, fate, count(reached) AS admissions, count(DISTINCT project_id) AS patients
FROM (VALUES (1, 'rejected'), (2, 'short_repeat'), (3, 'duplicate'), (4, 'no_days'), (5, 'no_age'),
             (6, 'over_25'), (7, 'no_class'), (8, 'outside_window'), (9, 'in_cohort')) AS steps(step, fate)
LEFT JOIN judged ON reached = step
GROUP BY step, fate

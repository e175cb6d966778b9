-- Each specialty's weekly bed days before and after the cut-off.
WITH bed_days AS (
    SELECT week_start, patient_class,
           CASE WHEN count(tfc_name) OVER (PARTITION BY tfc_name) >= 1000 THEN tfc_name
                ELSE 'Other/missing' END AS specialty
    FROM ($cohort_days)
), observations AS (
    SELECT {'patient_class': patient_class, 'variable': variable} AS grp, week_start >= DATE '2020-03-23' AS later,
           count(*) FILTER (specialty = variable)::DOUBLE AS value
    FROM bed_days
    JOIN (SELECT DISTINCT specialty AS variable FROM bed_days) ON true
    GROUP BY week_start, patient_class, variable
)
SELECT grp.*, * EXCLUDE (grp, n_missing) FROM ($quartiles_and_rank_sum_by_group)

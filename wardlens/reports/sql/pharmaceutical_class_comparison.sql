-- Each pharmaceutical class's daily days of therapy before and after the cut-off.
WITH observations AS (
    SELECT {'patient_class': patient_class, 'variable': drug_class} AS grp, covid AS later, rate AS value
    FROM ($pharmaceutical_class_dot)
    WHERE patient_class IS NOT NULL AND date >= DATE '2019-04-23'
)
SELECT grp.*, * EXCLUDE (grp, n_missing) FROM ($quartiles_and_rank_sum_by_group)

-- Every weekly measure before and after the cut-off. The outer joins keep a class that has no weeks.
WITH observations AS (
    SELECT {'patient_class': patient_class, 'variable': variable} AS grp, period = 'COVID-19' AS later, value
    FROM (
        SELECT patient_class, period, COLUMNS(* EXCLUDE (patient_class, week_start, period))::DOUBLE
        FROM (SELECT 'Inpatient' AS patient_class) LEFT JOIN ($weekly_inpatient_activity) ON true
    )
    UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (patient_class, period))))
    UNION ALL
    SELECT {'patient_class': patient_class, 'variable': variable}, period = 'COVID-19', value
    FROM (
        SELECT patient_class, period, COLUMNS(* EXCLUDE (patient_class, week_start, period))::DOUBLE
        FROM (SELECT 'Day Case' AS patient_class) LEFT JOIN ($weekly_day_case_activity) ON true
    )
    UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (patient_class, period))))
)
SELECT grp.*, * EXCLUDE (grp) FROM ($quartiles_and_rank_sum_by_group)

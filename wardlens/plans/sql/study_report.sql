-- The four comparison tables in one.
WITH series_tables AS (
    SELECT 1 AS report_table, * FROM ($weekly_activity_comparison)
    UNION ALL BY NAME
    SELECT 3 AS report_table, * FROM ($specialty_bed_day_comparison)
    UNION ALL BY NAME
    SELECT 4 AS report_table, * FROM ($therapeutic_class_comparison)
)
SELECT report_table, patient_class, variable, level, period, kind, n, pct, p25, median, p75, test, p_value,
       p_value < 0.05 AS significant
FROM (
    SELECT *, 'continuous' AS kind, CASE WHEN p_value IS NOT NULL THEN 'rank_sum' END AS test FROM series_tables
    UNION ALL BY NAME
    SELECT 2 AS report_table, * FROM ($case_mix_comparison)
)

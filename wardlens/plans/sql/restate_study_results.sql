-- The report on the admissions as extracted, beside the report on the admissions as amended.
WITH winners AS ($winning_amendments),
amended AS MATERIALIZED (
    SELECT * FROM patient_hospital_admissions ANTI JOIN winners USING (encounter_key)
    UNION ALL BY NAME
    SELECT * EXCLUDE (amendment_id, changed_at, change_type),
           (SELECT coalesce(max(src_row), 0) FROM patient_hospital_admissions)
               + row_number() OVER (ORDER BY encounter_key) AS src_row
    FROM winners
    WHERE change_type = 'upsert'
),
original AS ($study_report),
restated AS (WITH patient_hospital_admissions AS (FROM amended) FROM ($study_report))
SELECT coalesce(o.report_table, r.report_table) AS report_table,
       coalesce(o.patient_class, r.patient_class) AS patient_class,
       coalesce(o.variable, r.variable) AS variable,
       coalesce(o.level, r.level) AS level,
       coalesce(o.period, r.period) AS period,
       CASE WHEN o.period IS NULL THEN 'added' WHEN r.period IS NULL THEN 'removed' ELSE 'both' END AS status,
       o.n AS n_original, r.n, o.pct AS pct_original, r.pct, o.median AS median_original, r.median,
       o.p_value AS p_value_original, r.p_value, o.significant <> r.significant AS conclusion_changed
FROM original o
FULL JOIN restated r
    ON (o.report_table, o.patient_class, o.variable, o.period) = (r.report_table, r.patient_class, r.variable, r.period)
    AND o.level IS NOT DISTINCT FROM r.level

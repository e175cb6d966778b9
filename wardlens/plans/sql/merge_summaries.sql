-- The report as printable lines.
WITH cells AS (
    SELECT *,
           list_transform([median, p25, p75, pct],
                          lambda x: format('{:,.1f}', round(x::DECIMAL(38, 6), 1)::DOUBLE)) AS f,
           CASE kind WHEN 'continuous' THEN f[1] || ' (' || f[2] || ', ' || f[3] || ')'
                     ELSE format('{:,}', n) || ' (' || f[4] || '%)' END AS cell
    FROM ($study_report)
)
SELECT report_table, variable, level,
       row_number() OVER (
           PARTITION BY report_table
           ORDER BY variable = 'Other/missing', variable, level = 'Other/missing' NULLS FIRST, level
       )::INT AS position,
       max(cell) FILTER (patient_class = 'Day Case' AND period = 'Pre-COVID-19') AS day_case_before,
       max(cell) FILTER (patient_class = 'Day Case' AND period = 'COVID-19') AS day_case_after,
       max(p_value) FILTER (patient_class = 'Day Case') AS day_case_p,
       max(cell) FILTER (patient_class = 'Inpatient' AND period = 'Pre-COVID-19') AS inpatient_before,
       max(cell) FILTER (patient_class = 'Inpatient' AND period = 'COVID-19') AS inpatient_after,
       max(p_value) FILTER (patient_class = 'Inpatient') AS inpatient_p
FROM cells
GROUP BY report_table, variable, level

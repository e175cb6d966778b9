-- The relative change in the two headline medians.
SELECT patient_class, variable, max(median) FILTER (period = 'Pre-COVID-19') AS median_before,
       max(median) FILTER (period = 'COVID-19') AS median_after,
       (median_after - median_before) / nullif(median_before, 0) AS relative_change,
       abs(relative_change) AS change_size
FROM (VALUES ('Day Case', 'weekly_admissions'), ('Inpatient', 'drugs_per_bed_days')) AS h(patient_class, variable)
LEFT JOIN ($weekly_activity_comparison) USING (patient_class, variable)
GROUP BY patient_class, variable

-- Weekly admissions and discharges against the same weeks of 2016 to 2018.
WITH movements AS (
    SELECT source, patient_class, unnest(['admissions', 'discharges']) AS measure,
           unnest([start_date, end_date]) AS date
    FROM ($comparable_stays)
)
SELECT k.measure, c.patient_class, monday::DATE AS week_start, week(monday)::INT AS iso_week,
       count(*) FILTER (source = 'current' AND date_trunc('week', date) = monday) AS n,
       count(*) FILTER (source = 'legacy' AND isoyear(date) BETWEEN 2016 AND 2018) / 3 AS baseline,
       n / nullif(baseline, 0) AS ratio
FROM generate_series(DATE '2019-04-29', DATE '2020-08-31', INTERVAL 7 DAY) AS weeks(monday)
JOIN (VALUES ('admissions'), ('discharges')) AS k(measure) ON true
JOIN (VALUES ('Day Case'), ('Inpatient')) AS c(patient_class) ON true
LEFT JOIN movements m ON m.measure = k.measure AND m.patient_class = c.patient_class AND week(date) = week(monday)
GROUP BY k.measure, c.patient_class, monday

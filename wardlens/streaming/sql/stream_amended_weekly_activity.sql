-- The amended stays per week of admission.
SELECT date_trunc('week', start_datetime)::DATE AS week_start, count(*) AS admissions,
       count(*) FILTER (end_datetime::DATE = start_datetime::DATE) AS day_cases,
       count(*) FILTER (end_datetime::DATE > start_datetime::DATE) AS inpatients,
       count(*) FILTER (end_datetime::DATE < start_datetime::DATE) AS reversed,
       count(*) FILTER (end_datetime IS NULL) AS still_open
FROM ($merge_admission_amendments)
GROUP BY ALL

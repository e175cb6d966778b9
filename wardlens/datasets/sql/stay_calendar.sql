-- Calendar features of every recorded stay.
SELECT src_row AS adms_id, start_datetime::DATE AS start_date, end_datetime::DATE AS end_date,
       (end_date - start_date)::INT AS los, dayname(start_date) AS start_dow, dayname(end_date) AS end_dow,
       date_trunc('week', start_date)::DATE AS start_first_day_of_week,
       date_trunc('week', end_date)::DATE AS end_first_day_of_week,
       date_trunc('month', end_date)::DATE AS end_year_month, start_date < DATE '2019-04-19' AS before_go_live
FROM patient_hospital_admissions
WHERE project_id IS NOT NULL AND start_datetime IS NOT NULL

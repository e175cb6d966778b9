-- Surgery bookings that have a length, with calendar features.
SELECT *, start_datetime::DATE AS start_date, dayname(start_datetime) AS start_dow,
       date_trunc('month', start_datetime)::DATE AS start_year_month,
       date_trunc('week', start_datetime)::DATE AS first_day_of_week,
       (isodow(start_datetime) < 6
           AND start_datetime::DATE NOT IN (SELECT holiday_date FROM bank_holidays))::INT AS working_day,
       (epoch_us(end_datetime) - epoch_us(start_datetime)) / 60e6 AS procedure_length
FROM patient_theatre_list
WHERE project_id IS NOT NULL AND end_datetime <> start_datetime

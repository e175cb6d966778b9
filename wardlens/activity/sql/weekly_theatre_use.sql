-- Weekly surgery bookings by outcome.
WITH booked AS (
    SELECT *, (epoch_us(end_datetime) - epoch_us(start_datetime)) / 60e6 AS length,
           CASE WHEN procedure_cancelled = 1 THEN 'cancelled'
                WHEN procedure_not_performed = 1 THEN 'not_performed'
                WHEN procedure_cancelled = 0 AND procedure_not_performed = 0 THEN 'performed'
                ELSE 'unclear' END AS outcome
    FROM patient_theatre_list
    WHERE project_id IS NOT NULL AND start_datetime IS NOT NULL
)
SELECT date_trunc('week', start_datetime)::DATE AS week_start, count(*) AS bookings,
       count(*) FILTER (outcome = 'cancelled') AS cancelled,
       count(*) FILTER (outcome = 'not_performed') AS not_performed,
       count(*) FILTER (outcome = 'performed') AS performed, count(*) FILTER (outcome = 'unclear') AS unclear,
       cancelled / bookings AS cancelled_share,
       coalesce(sum(number_of_procedures) FILTER (outcome = 'performed'), 0)::BIGINT AS procedures,
       coalesce(sum(length) FILTER (outcome = 'performed' AND length > 0), 0) AS theatre_minutes
FROM booked
GROUP BY 1

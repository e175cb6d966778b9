-- Stays present, arriving and leaving per directorate and hour.
WITH stay_hours AS (
    SELECT directorate, start_datetime, end_datetime, original_end_date,
           unnest(range(date_trunc('hour', start_datetime), end_datetime, INTERVAL 1 HOUR)) AS hour_start
    FROM ($clean_admissions)
    WHERE end_datetime > start_datetime
)
SELECT directorate, hour_start, count(*) AS present, count(*) FILTER (hour_start <= start_datetime) AS arrivals,
       count(original_end_date) FILTER (hour_start + INTERVAL 1 HOUR >= end_datetime) AS departures
FROM stay_hours
GROUP BY ALL

-- Daily surgical encounters with their rolling mean.
WITH daily_counts AS (
    SELECT patient_class AS series, date, count(*) AS n
    FROM ($admission_theatre)
    WHERE date >= DATE '2019-04-24'
    GROUP BY ALL
)
SELECT series AS patient_class, date, n AS theatre_encounter, roll_mean FROM ($centred_mean_of_seven)

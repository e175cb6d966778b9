-- Doses by the admission date of their stay, with their rolling mean.
WITH daily_counts AS (
    SELECT patient_class AS series, start_datetime_adms::DATE AS date, count(*) AS n
    FROM ($admission_administrations)
    WHERE start_datetime_meds_given IS NOT NULL AND start_datetime_adms >= TIMESTAMP '2019-04-24'
    GROUP BY 1, 2
)
SELECT series AS patient_class, date AS start_date, n, roll_mean FROM ($centred_mean_of_seven)

-- The daily inpatient census with its rolling mean.
WITH daily_counts AS (
    SELECT 'Inpatient' AS series, dawn::DATE AS date, count(*) AS n
    FROM (
        SELECT end_datetime_adms,
               unnest(generate_series(start_datetime_adms::DATE, end_datetime_adms::DATE, INTERVAL 1 DAY)) AS dawn
        FROM ($study_cohort)
        WHERE patient_class = 'Inpatient'
    )
    WHERE end_datetime_adms > dawn
    GROUP BY dawn
)
SELECT date AS base_date, n, roll_mean FROM ($centred_mean_of_seven)

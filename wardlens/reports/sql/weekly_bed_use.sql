-- The cohort's bed days and nights per week.
SELECT week_start, count(*) AS weekly_bed_days, count(*) FILTER (date <> end_datetime_adms::DATE) AS weekly_bed_nights
FROM ($cohort_days)
GROUP BY week_start

-- Daily admissions, discharges and day cases with their rolling means.
WITH members AS ($study_cohort),
daily_counts AS (
    SELECT CASE patient_class WHEN 'Inpatient' THEN 'Admissions' ELSE 'Day Cases' END AS series,
           start_datetime_adms::DATE AS date, count(*) AS n
    FROM members
    GROUP BY ALL
    UNION ALL
    SELECT 'Discharges', original_end_date, count(*)
    FROM members
    WHERE patient_class = 'Inpatient' AND original_end_date IS NOT NULL
    GROUP BY original_end_date
)
SELECT series AS type, date, n, roll_mean FROM ($centred_mean_of_seven)

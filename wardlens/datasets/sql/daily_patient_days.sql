-- Patient-days per date and class.
SELECT date, patient_class, count(*) AS patient_days FROM ($patient_day_spine) GROUP BY ALL

-- Dose rows per patient-day.
SELECT d.date, d.patient_class, meds_given, patient_days, meds_given / patient_days AS meds_given_per_pd
FROM ($daily_patient_days) d
LEFT JOIN (
    SELECT date, patient_class, count(*) AS meds_given FROM ($admission_administrations) GROUP BY ALL
) g ON g.date = d.date AND g.patient_class IS NOT DISTINCT FROM d.patient_class

-- Patient-days per date, class and pooled specialty.
SELECT date, patient_class, tfc_name, count(*) AS patient_days
FROM ($linkable_days)
WHERE date >= DATE '2019-04-23'
GROUP BY ALL

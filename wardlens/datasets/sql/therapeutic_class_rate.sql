-- Administrations per 100 patient-days, by therapeutic class.
WITH class_counts AS (
    SELECT date, patient_class, drug_class, count(*) AS n FROM ($doses_by_pooled_class) GROUP BY ALL
)
SELECT date, patient_class, drug_class, n AS meds_given, patient_days, n / patient_days * 100 AS rate,
       100 AS per, covid
FROM ($zero_filled_class_counts)

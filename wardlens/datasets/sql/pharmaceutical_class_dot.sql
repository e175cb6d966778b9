-- Days of therapy per 1000 patient-days, by pharmaceutical class.
WITH class_counts AS (
    SELECT date, patient_class, drug_pharmaceutical_class_name AS drug_class, count(DISTINCT adms_id) AS n
    FROM ($admission_administrations)
    GROUP BY ALL
)
SELECT date, patient_class, drug_class, n AS days_of_therapy, patient_days, n / patient_days * 1000 AS rate,
       1000 AS per, covid
FROM ($zero_filled_class_counts)

-- Linked dose rows with rare and missing therapeutic classes pooled.
SELECT adms_id, date, patient_class,
       CASE WHEN count(drug_therapeutic_class_name) OVER (PARTITION BY drug_therapeutic_class_name) >= 1000
            THEN drug_therapeutic_class_name ELSE 'Other/missing' END AS drug_class
FROM ($admission_administrations)

-- Drug codes with several classifications and the dose rows that these add.
SELECT c.drug_code, classifications, n_orders, count(d.project_id) AS doses,
       count(d.project_id) * (classifications - 1) AS extra_rows
FROM (
    SELECT drug_code,
           count(DISTINCT [drug_therapeutic_class_name, drug_pharmaceutical_class_name,
                           drug_pharmaceutical_subclass_name]) AS classifications,
           count(*) AS n_orders
    FROM ($clean_orders)
    GROUP BY drug_code
) c
LEFT JOIN patient_medication_admins d ON d.drug_code IS NOT DISTINCT FROM c.drug_code AND d.start_datetime IS NOT NULL
WHERE classifications > 1
GROUP BY c.drug_code, classifications, n_orders

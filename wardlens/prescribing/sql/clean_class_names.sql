-- Column names and labels for the drug classes in the orders.
WITH class_names AS (
    SELECT prefix, class_name, count(*) AS n_orders
    FROM (
        SELECT unnest(['dtc', 'dpc']) AS prefix,
               unnest([drug_therapeutic_class_name, drug_pharmaceutical_class_name]) AS class_name
        FROM patient_medication_orders
    )
    WHERE class_name IS NOT NULL
    GROUP BY ALL
)
SELECT prefix, class_name, column_name, replace(upper(column_name[5]) || column_name[6:], '_', ' ') AS label, n_orders
FROM class_names
JOIN ($unique_column_names) USING (prefix, class_name)

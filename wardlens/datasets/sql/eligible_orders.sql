-- Inpatient orders that count as medication.
SELECT *
FROM (
    SELECT project_id, start_date, start_datetime, end_datetime, drug_code, drug_name,
           $classes_with_nutrition, admins_this_period
    FROM ($clean_orders)
    WHERE medication_order_mode_name = 'Inpatient'
)
-- Therapeutic classes whose orders are not medication.
WHERE coalesce(drug_therapeutic_class_name, '') NOT IN (
    'Parenteral nutrition', 'Ingredient', 'Hypodermic equipment',
    'Miscellaneous aids & materials for diagnostic procedures')

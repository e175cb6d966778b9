-- The wording and scale of each variable of the report.
WITH variables AS (SELECT DISTINCT report_table, variable FROM ($study_report)),
class_names AS (SELECT 'dtc' AS prefix, variable AS class_name FROM variables WHERE report_table = 4)
SELECT report_table, variable,
       CASE WHEN report_table = 3 THEN variable
            WHEN variable = 'weekly_drugs_given' THEN 'Weekly medication administrations'
            WHEN variable = 'weekly_theatre' THEN 'Weekly surgical encounters'
            WHEN variable = 'drugs_per_bed_days' THEN 'Weekly medication administrations per patient bed days'
            WHEN variable = 'theatre_encounters_per_bed_days' THEN 'Weekly surgical encounters per patient bed days'
            WHEN variable = 'age_years' THEN 'Age at admission, years'
            WHEN variable = 'hosp_days_adms' THEN 'Length of stay, days'
            WHEN variable = 'drug_admins_per_hosp_days' THEN 'Medication administrations per day in hospital'
            WHEN variable = 'at_least_one_drug_admin' THEN 'At least one medication administration'
            WHEN variable = 'theatre_procedure_ever' THEN 'At least one surgical encounter'
            ELSE replace(upper(variable[1]) || variable[2:], '_', ' ') END AS label,
       CASE WHEN report_table = 1 AND variable IN ('drugs_per_bed_days', 'theatre_encounters_per_bed_days')
            THEN 1000 END AS per
FROM variables
WHERE report_table < 4
UNION ALL
SELECT 4, class_name, replace(upper(column_name[5]) || column_name[6:], '_', ' '), 100 FROM ($unique_column_names)

-- The per-stay measures of the case-mix table.
SELECT adms_id, patient_class, period, age_years, sex = 'M' AS male, hosp_days_adms, admission_type,
       admission_source, total_drugs_admin / hosp_days_adms AS drug_admins_per_hosp_days,
       total_drugs_ordered / hosp_days_adms AS drug_orders_per_hosp_days,
       nullif(total_drugs_ordered, 0) / hosp_days_adms AS drug_orders_per_hosp_days_if_any,
       total_drugs_admin > 0 AS at_least_one_drug_admin, theatre_procedure_ever
FROM ($study_cohort)
JOIN ($periods) ON later = covid

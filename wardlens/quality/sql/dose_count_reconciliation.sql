-- Reported against recorded doses per stay.
SELECT f.adms_id, f.patient_class, f.tfc_name, total_drugs_admin AS reported, count(d.adms_id) AS recorded,
       count(DISTINCT (drug_code, start_datetime_meds_given)) FILTER (d.adms_id IS NOT NULL) AS recorded_distinct,
       recorded - total_drugs_admin AS difference,
       CASE sign(difference) WHEN 0 THEN 'equal' WHEN 1 THEN 'more_recorded' ELSE 'more_reported' END AS status
FROM ($admission_facts) f
LEFT JOIN ($admission_administrations) d ON d.adms_id = f.adms_id AND start_datetime_meds_given IS NOT NULL
GROUP BY f.adms_id, f.patient_class, f.tfc_name, total_drugs_admin

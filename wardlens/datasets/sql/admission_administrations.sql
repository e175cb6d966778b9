-- Hospital days, once for each dose given that day within the stay; a day without any dose appears once.
WITH given AS (
    SELECT project_id, start_datetime AS start_datetime_meds_given, drug_code, drug_name, $classes_with_nutrition
    FROM ($clean_administrations)
    WHERE NOT regexp_matches(drug_name, 'DUMMY DRUG|METHOTREXATE LEVEL')
)
SELECT adms_id, date, d.project_id, patient_class, tfc_name, start_datetime_adms, end_datetime_adms,
       g.* EXCLUDE (project_id),
       count(start_datetime_meds_given) OVER (PARTITION BY adms_id) = 0 AS adm_no_drugs, sex, age_years
FROM ($linkable_days) d
LEFT JOIN given g ON g.project_id = d.project_id AND start_datetime_meds_given::DATE = d.date
WHERE coalesce(start_datetime_meds_given BETWEEN start_datetime_adms AND end_datetime_adms,
               start_datetime_meds_given IS NULL)

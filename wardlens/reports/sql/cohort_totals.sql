-- The size of the study per patient class and overall.
SELECT label AS patient_class, count(adms_id) AS admissions, count(DISTINCT project_id) AS patients,
       coalesce(sum(total_drugs_admin), 0)::BIGINT AS administrations,
       coalesce(sum(theatre_performed_per_adms), 0)::BIGINT AS procedures,
       count(*) FILTER (total_drugs_admin = 0) AS admissions_without_medication,
       max(start_datetime_adms)::DATE AS last_admission_date,
       count(DISTINCT yearweek(start_datetime_adms)) FILTER (NOT covid) AS weeks_pre,
       count(DISTINCT yearweek(start_datetime_adms)) FILTER (covid) AS weeks_post
FROM (VALUES ('Day Case'), ('Inpatient'), ('All')) AS classes(label)
LEFT JOIN ($study_cohort) c ON label IN (c.patient_class, 'All')
GROUP BY label

-- One analysis row per stay of a patient up to 25.
WITH totals AS (
    SELECT adms_id, project_id, patient_class, tfc_name, start_datetime_adms, end_datetime_adms, sex, age_years,
           theatre_performed_per_adms, theatre_procedure_ever,
           count(start_datetime_meds) AS total_drugs_ordered,
           coalesce(sum(admins_this_period), 0)::BIGINT AS total_drugs_admin
    FROM ($admission_day_orders)
    GROUP BY ALL
)
SELECT adms_id, t.project_id, t.patient_class, t.tfc_name, start_datetime_adms, end_datetime_adms,
       original_end_date, hosp_days_adms, sex, age_years, principal_problem,
       CASE WHEN count(a.admission_type) OVER (PARTITION BY a.admission_type) BETWEEN 1 AND 999
            THEN 'Other/missing' ELSE a.admission_type END AS admission_type,
       CASE WHEN count(a.admission_source) OVER (PARTITION BY a.admission_source) BETWEEN 1 AND 999
            THEN 'Other/missing' ELSE a.admission_source END AS admission_source,
       a.admission_type AS admission_type_orig, a.admission_source AS admission_source_orig,
       theatre_performed_per_adms, theatre_procedure_ever, total_drugs_ordered, total_drugs_admin,
       (epoch_us(end_datetime) - epoch_us(start_datetime)) / 86400e6 AS los_days,
       (epoch_us(end_datetime) - epoch_us(start_datetime)) / 60e6 AS los_minutes,
       total_drugs_ordered / nullif(los_days, 0) AS drugs_per_los,
       start_datetime >= TIMESTAMP '2020-03-23' AS covid
FROM totals t
JOIN ($clean_admissions) a USING (adms_id)

-- Operations that took place, with each stay in progress on their date.
SELECT adms_id, d.project_id, date, patient_class, tfc_name, t.start_datetime AS start_datetime_theatre,
       t.end_datetime AS end_datetime_theatre, procedure_length, number_of_procedures
FROM ($linkable_days) d
JOIN ($clean_theatre) t ON t.project_id = d.project_id AND t.start_date = d.date
WHERE procedure_cancelled = 0 AND procedure_not_performed = 0

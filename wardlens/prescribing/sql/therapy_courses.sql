-- Unbroken runs of treatment days per stay and pharmaceutical class.
WITH treated AS (
    SELECT adms_id, drug_pharmaceutical_class_name AS drug_class, date,
           date - (dense_rank() OVER (PARTITION BY adms_id, drug_class ORDER BY date))::INT AS run
    FROM ($admission_administrations)
    WHERE start_datetime_meds_given IS NOT NULL AND drug_pharmaceutical_class_name IS NOT NULL
)
SELECT adms_id, drug_class, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date)::INT AS course_days,
       count(*) AS doses, row_number() OVER (PARTITION BY adms_id, drug_class ORDER BY run)::INT AS course_no
FROM treated
GROUP BY adms_id, drug_class, run

-- Weekly episodes with a column per tracked specialty.
SELECT date_trunc('week', start_datetime)::DATE AS week_start,
       count(*) FILTER (tfc_name = 'Oncology') AS oncology,
       count(*) FILTER (tfc_name = 'Haematology') AS haematology,
       count(*) FILTER (tfc_name = 'Cardiology') AS cardiology,
       count(*) FILTER (tfc_name = 'Intensive Care') AS intensive_care,
       count(*) FILTER (tfc_name = 'Marrow Transplant') AS marrow_transplant,
       count(*) - oncology - haematology - cardiology - intensive_care - marrow_transplant AS other_missing,
       count(*) AS total
FROM patient_episodes
WHERE start_datetime IS NOT NULL
GROUP BY 1

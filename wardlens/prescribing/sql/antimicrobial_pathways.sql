-- The sequences of antimicrobial regimens in the cohort's stays, counted per patient class and period.
WITH given AS (
    SELECT DISTINCT adms_id, date, coalesce(drug_pharmaceutical_class_name, 'Other/missing') AS drug_class
    FROM ($admission_administrations)
    WHERE drug_therapeutic_class_name = 'Infection'
), regimens AS (
    SELECT *, regimen IS DISTINCT FROM lag(regimen) OVER (PARTITION BY adms_id ORDER BY date) AS is_change
    FROM (SELECT adms_id, date, string_agg(drug_class, ' + ' ORDER BY drug_class) AS regimen FROM given GROUP BY ALL)
), pathways AS (
    SELECT adms_id, string_agg(regimen, ' > ' ORDER BY date) FILTER (is_change) AS pathway, count(*) AS dates
    FROM regimens
    GROUP BY adms_id
)
SELECT patient_class, covid, pathway, count(*) AS stays, count(DISTINCT project_id) AS patients,
       sum(dates)::BIGINT AS treated_days, count(*) / sum(count(*)) OVER (PARTITION BY patient_class, covid) AS share
FROM pathways JOIN ($study_cohort) USING (adms_id)
GROUP BY patient_class, covid, pathway

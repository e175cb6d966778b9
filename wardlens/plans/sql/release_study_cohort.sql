-- The cohort's stays, each with only the traits that at least five patients share.
WITH traits AS (
    SELECT *, date_trunc('month', start_datetime_adms)::DATE AS month_start,
           CASE WHEN age_years < 1 THEN 0 WHEN age_years < 5 THEN 1 WHEN age_years < 12 THEN 2 ELSE 3 END AS age_band
    FROM ($study_cohort)
), all_shown AS (
    SELECT *, CASE WHEN count(DISTINCT project_id) OVER alike >= 5 THEN 0 END AS stage FROM traits
    WINDOW alike AS (PARTITION BY patient_class, covid, tfc_name, age_band, sex, month_start)
), without_month AS (
    SELECT * REPLACE (coalesce(stage, CASE WHEN count(DISTINCT project_id) OVER alike >= 5 THEN 1 END) AS stage)
    FROM all_shown WINDOW alike AS (PARTITION BY stage, patient_class, covid, tfc_name, age_band, sex)
), without_sex AS (
    SELECT * REPLACE (coalesce(stage, CASE WHEN count(DISTINCT project_id) OVER alike >= 5 THEN 2 END) AS stage)
    FROM without_month WINDOW alike AS (PARTITION BY stage, patient_class, covid, tfc_name, age_band)
), without_age AS (
    SELECT * REPLACE (coalesce(stage, CASE WHEN count(DISTINCT project_id) OVER alike >= 5 THEN 3 END) AS stage)
    FROM without_sex WINDOW alike AS (PARTITION BY stage, patient_class, covid, tfc_name)
), without_specialty AS (
    SELECT * REPLACE (coalesce(stage, CASE WHEN count(DISTINCT project_id) OVER alike >= 5 THEN 4 END) AS stage)
    FROM without_age WINDOW alike AS (PARTITION BY stage, patient_class, covid)
)
SELECT stage, patient_class, covid, CASE WHEN stage < 4 THEN tfc_name END AS tfc_name,
       CASE WHEN stage < 2 THEN sex END AS sex, CASE WHEN stage < 3 THEN age_band END AS age_band,
       CASE WHEN stage < 1 THEN month_start END AS month_start,
       hosp_days_adms, total_drugs_admin, theatre_procedure_ever
FROM without_specialty
WHERE stage IS NOT NULL

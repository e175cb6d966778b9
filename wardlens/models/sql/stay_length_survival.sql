-- The Kaplan-Meier curve of inpatient length of stay per period.
WITH lengths AS (
    SELECT period, hosp_days_adms,
           sum(count(*)) OVER (PARTITION BY period ORDER BY hosp_days_adms DESC)::BIGINT AS at_risk,
           count(original_end_date) AS discharges, count(*) - count(original_end_date) AS censored
    FROM ($study_cohort)
    JOIN ($periods) ON later = covid
    WHERE patient_class = 'Inpatient'
    GROUP BY period, hosp_days_adms
)
SELECT *, product(1 - discharges / at_risk) OVER (PARTITION BY period ORDER BY hosp_days_adms) AS still_in_hospital
FROM lengths

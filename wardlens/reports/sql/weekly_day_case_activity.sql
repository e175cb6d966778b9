-- Day cases per week with their doses and procedures.
SELECT date_trunc('week', start_datetime_adms)::DATE AS week_start, period, count(*) AS weekly_admissions,
       sum(total_drugs_admin) / count(*) * 1000 AS drugs_per_bed_days,
       sum(theatre_performed_per_adms) / count(*) * 1000 AS theatre_encounters_per_bed_days,
       sum(total_drugs_admin)::BIGINT AS weekly_drugs_given, sum(theatre_performed_per_adms)::BIGINT AS weekly_theatre
FROM ($study_cohort)
JOIN ($periods) ON later = covid
WHERE patient_class = 'Day Case'
GROUP BY ALL

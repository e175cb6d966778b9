-- Inpatient activity in each week that has an admission.
WITH inpatients AS (SELECT * FROM ($study_cohort) WHERE patient_class = 'Inpatient'),
admitted AS (
    SELECT date_trunc('week', start_datetime_adms)::DATE AS week_start, count(*) AS weekly_admissions,
           sum(theatre_performed_per_adms)::BIGINT AS weekly_theatre
    FROM inpatients
    GROUP BY ALL
), sent_home AS (
    SELECT date_trunc('week', end_datetime_adms)::DATE AS week_start, count(*) AS weekly_discharges
    FROM inpatients
    WHERE discharged
    GROUP BY ALL
), dosed AS (
    SELECT date_trunc('week', start_datetime_meds_given)::DATE AS week_start, count(*) AS weekly_drugs_given
    FROM ($admission_administrations)
    WHERE patient_class = 'Inpatient'
    GROUP BY ALL
)
SELECT week_start, period, weekly_admissions, weekly_discharges, nullif(weekly_bed_nights, 0) AS weekly_bed_nights,
       weekly_bed_days, weekly_drugs_given / weekly_bed_days * 1000 AS drugs_per_bed_days,
       weekly_theatre / weekly_bed_days * 1000 AS theatre_encounters_per_bed_days, weekly_drugs_given, weekly_theatre
FROM admitted
LEFT JOIN sent_home USING (week_start)
LEFT JOIN dosed USING (week_start)
LEFT JOIN ($weekly_bed_use) USING (week_start)
JOIN ($periods) ON later = (week_start >= DATE '2020-03-23')

-- Monthly antimicrobial exposure per specialty and patient class.
SELECT date_trunc('month', date)::DATE AS month_start, patient_class, tfc_name, count(*) AS patient_days,
       count(agents) AS days_of_therapy, coalesce(sum(agents), 0)::BIGINT AS agent_days,
       count(agents) / count(*) * 1000 AS rate
FROM ($linkable_days)
LEFT JOIN (
    SELECT adms_id, date, count(DISTINCT [drug_code]) AS agents
    FROM ($admission_administrations)
    WHERE drug_therapeutic_class_name = 'Infection'
    GROUP BY ALL
) USING (adms_id, date)
GROUP BY ALL

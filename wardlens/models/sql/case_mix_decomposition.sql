-- The change in doses per hospital day, split into mix and rate effects per specialty.
WITH totals AS (
    SELECT patient_class, tfc_name,
           sum(hosp_days_adms) FILTER (NOT covid) AS days_before, sum(hosp_days_adms) FILTER (covid) AS days_after,
           sum(total_drugs_admin) FILTER (NOT covid) / days_before AS seen_before,
           sum(total_drugs_admin) FILTER (covid) / days_after AS seen_after
    FROM ($study_cohort)
    GROUP BY patient_class, tfc_name
)
SELECT patient_class, tfc_name,
       coalesce(days_before, 0) / sum(days_before) OVER (PARTITION BY patient_class) AS share_before,
       coalesce(days_after, 0) / sum(days_after) OVER (PARTITION BY patient_class) AS share_after,
       coalesce(seen_before, seen_after) AS rate_before, coalesce(seen_after, seen_before) AS rate_after,
       (share_after - share_before) * (rate_before + rate_after) / 2 AS mix_effect,
       (rate_after - rate_before) * (share_before + share_after) / 2 AS rate_effect
FROM totals
QUALIFY mix_effect IS NOT NULL

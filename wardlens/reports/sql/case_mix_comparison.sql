-- The characteristics of the patients admitted before and after the cut-off.
WITH measured AS (
    SELECT patient_class, period = 'COVID-19' AS later,
           unnest(['age_years', 'hosp_days_adms', 'drug_admins_per_hosp_days', 'admission_type', 'admission_source',
                   'male', 'at_least_one_drug_admin', 'theatre_procedure_ever']) AS variable,
           unnest([age_years, hosp_days_adms, drug_admins_per_hosp_days]) AS value,
           unnest([NULL, NULL, NULL, admission_type, admission_source, male::VARCHAR,
                   at_least_one_drug_admin::VARCHAR, theatre_procedure_ever::VARCHAR]) AS text
    FROM ($case_mix_measures)
), with_kind AS (
    SELECT {'patient_class': patient_class, 'variable': variable} AS grp, later, value,
           count(DISTINCT value) OVER same = 2 AND min(value) OVER same = 0 AND max(value) OVER same = 1 AS zero_or_one,
           CASE WHEN zero_or_one THEN (value = 1)::VARCHAR
                ELSE coalesce(text, rtrim(rtrim(printf('%.6f', value), '0'), '.')) END AS level,
           CASE WHEN zero_or_one OR variable IN ('male', 'at_least_one_drug_admin', 'theatre_procedure_ever')
                THEN 'dichotomous'
                WHEN count(DISTINCT value) OVER same < 10 THEN 'categorical'
                ELSE 'continuous' END AS kind
    FROM measured
    WINDOW same AS (PARTITION BY patient_class, variable)
),
observations AS (SELECT * FROM with_kind WHERE kind = 'continuous'),
level_observations AS (SELECT * FROM with_kind WHERE kind <> 'continuous'),
pearson AS ($chi_square_by_group),
two_by_two AS (
    SELECT grp, cells[1] AS a, cells[2] AS b, cells[3] AS c, cells[4] AS d FROM pearson WHERE df = 1 AND low_expected
), level_counts AS (
    SELECT l.grp, shown, period, l.kind, count(*) FILTER (level = shown) AS n, count(level) AS known
    FROM (
        SELECT DISTINCT grp, kind, CASE kind WHEN 'dichotomous' THEN 'true' ELSE level END AS shown
        FROM level_observations
    ) l
    JOIN ($periods) p ON shown IS NOT NULL
    LEFT JOIN level_observations o ON o.grp = l.grp AND o.later = p.later
    GROUP BY ALL
)
SELECT grp.*, shown AS level, period, kind, n, 100 * n / nullif(known, 0) AS pct,
       NULL::DOUBLE AS p25, NULL::DOUBLE AS median, NULL::DOUBLE AS p75,
       CASE WHEN fisher.p_value IS NOT NULL THEN 'fisher' WHEN df IS NOT NULL THEN 'chi_square' END AS test,
       coalesce(fisher.p_value, pearson.p_value) AS p_value
FROM level_counts
LEFT JOIN (SELECT grp AS tested, df, p_value FROM pearson) pearson ON pearson.tested = grp
LEFT JOIN (SELECT grp AS tested, p_value FROM ($fisher_by_group)) fisher ON fisher.tested = grp
UNION ALL
SELECT grp.*, NULL, period, 'continuous', n, NULL, p25, median, p75,
       CASE WHEN p_value IS NOT NULL THEN 'rank_sum' END, p_value
FROM ($quartiles_and_rank_sum_by_group)

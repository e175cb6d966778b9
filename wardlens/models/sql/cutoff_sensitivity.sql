-- The weekly admissions comparison for every possible cut-off week.
WITH weeks AS (
    SELECT patient_class, date_trunc('week', start_datetime_adms)::DATE AS monday, count(*)::DOUBLE AS value
    FROM ($study_cohort)
    GROUP BY ALL
), observations AS (
    SELECT {'patient_class': patient_class, 'cutoff': c.monday} AS grp, w.monday >= c.monday AS later, w.value
    FROM weeks w
    JOIN weeks c USING (patient_class)
), medians AS (
    SELECT grp AS trial, median(value) FILTER (NOT later) AS median_before, median(value) FILTER (later) AS median_after
    FROM observations
    GROUP BY grp
)
SELECT grp.*, n1 AS weeks_before, n2 AS weeks_after, median_before, median_after,
       (median_after - median_before) / median_before AS relative_change, statistic, p_value
FROM ($rank_sum_by_group)
JOIN medians ON trial = grp
WHERE n1 > 0

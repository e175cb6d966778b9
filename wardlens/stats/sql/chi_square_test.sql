-- Whether each service's admission type and source changed at the cut-off.
WITH level_observations AS (
    SELECT {'service': hospital_service, 'variable': unnest(['admission_type', 'admission_source'])} AS grp,
           start_datetime >= TIMESTAMP '2020-03-23' AS later, unnest([admission_type, admission_source]) AS level
    FROM patient_hospital_admissions
    WHERE start_datetime IS NOT NULL
)
SELECT g.grp.service AS hospital_service, g.grp.variable AS variable, n, statistic, df, p_value, low_expected
FROM (SELECT grp, count(level) AS n FROM level_observations GROUP BY grp) g
LEFT JOIN ($chi_square_by_group) t ON t.grp IS NOT DISTINCT FROM g.grp

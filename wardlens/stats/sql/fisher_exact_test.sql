-- Whether each drug's share of unused orders changed at the cut-off.
WITH two_by_two AS (
    SELECT drug_code AS grp, count(*) FILTER (unused AND NOT later) AS a,
           count(*) FILTER (NOT unused AND NOT later) AS b, count(*) FILTER (unused AND later) AS c,
           count(*) FILTER (NOT unused AND later) AS d
    FROM (
        SELECT drug_code, admins_this_period = 0 AS unused, start_datetime >= TIMESTAMP '2020-03-23' AS later
        FROM patient_medication_orders
    )
    WHERE drug_code IS NOT NULL AND unused IS NOT NULL AND later IS NOT NULL
    GROUP BY drug_code
)
SELECT grp AS drug_code, a AS unused_before, b AS used_before, c AS unused_after, d AS used_after, p_value
FROM two_by_two
LEFT JOIN ($fisher_by_group) USING (grp)

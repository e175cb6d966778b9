-- Whether each drug's order duration changed at the cut-off.
WITH observations AS (
    SELECT drug_code AS grp, start_datetime >= TIMESTAMP '2020-03-23' AS later,
           epoch_us(end_datetime) - epoch_us(start_datetime) AS value
    FROM patient_medication_orders
    WHERE drug_code IS NOT NULL
)
SELECT grp AS drug_code, n1, n2, statistic, method, p_value FROM ($rank_sum_by_group)

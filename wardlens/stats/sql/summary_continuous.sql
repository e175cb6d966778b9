-- Quartiles of two order measures per mode and period.
WITH measured AS (
    SELECT medication_order_mode_name AS stratum, start_datetime >= TIMESTAMP '2020-03-23' AS later,
           unnest(['admins_this_period', 'order_hours']) AS variable,
           unnest([admins_this_period, (epoch_us(end_datetime) - epoch_us(start_datetime)) / 3600e6]) AS value
    FROM patient_medication_orders
)
SELECT stratum, variable, period, count(value) AS n, count(*) - count(value) AS n_missing,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS p75
FROM measured
JOIN ($periods) USING (later)
GROUP BY ALL

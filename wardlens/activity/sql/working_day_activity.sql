-- Orders and operations per day on working days and days off.
WITH study_days AS (
    SELECT dawn::DATE AS date, dawn >= DATE '2020-03-23' AS later,
           (isodow(dawn) < 6 AND dawn::DATE NOT IN (SELECT holiday_date FROM bank_holidays))::INT AS working_day
    FROM generate_series(DATE '2019-04-23', DATE '2020-09-05', INTERVAL 1 DAY) AS dawns(dawn)
), happenings AS (
    SELECT lower(medication_order_mode_name) || '_orders' AS activity, start_date
    FROM ($clean_orders)
    WHERE medication_order_mode_name IN ('Inpatient', 'Outpatient')
    UNION ALL
    SELECT 'operations', start_date FROM ($clean_theatre) WHERE procedure_cancelled = 0 AND procedure_not_performed = 0
)
SELECT a.activity, period, w.working_day, count(DISTINCT date) AS n_days, count(start_date) AS n_events,
       n_events / nullif(n_days, 0) AS per_day
FROM (VALUES ('inpatient_orders'), ('outpatient_orders'), ('operations')) AS a(activity)
JOIN ($periods) p ON true
JOIN (VALUES (0), (1)) AS w(working_day) ON true
LEFT JOIN study_days d ON d.later = p.later AND d.working_day = w.working_day
LEFT JOIN happenings h ON h.activity = a.activity AND start_date = date
GROUP BY a.activity, period, w.working_day

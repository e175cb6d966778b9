-- Outpatients on each drug class, week by week, from whether each was treated then, just before and ever before.
WITH cover AS (
    SELECT project_id, drug_therapeutic_class_name AS drug_class, date_trunc('week', start_datetime)::DATE AS since,
           date_trunc('week', greatest(start_datetime, end_datetime))::DATE AS through
    FROM ($clean_orders)
    WHERE medication_order_mode_name = 'Outpatient'
), weeks AS (
    SELECT monday::DATE AS week_start
    FROM generate_series(DATE '2019-04-29', DATE '2020-08-31', INTERVAL 7 DAY) AS mondays(monday)
), treated AS (
    SELECT project_id, drug_class, week_start, bool_or(week_start BETWEEN since AND through) AS this_week,
           bool_or(week_start - 7 BETWEEN since AND through) AS last_week, bool_or(since < week_start) AS earlier
    FROM cover
    JOIN weeks ON true
    GROUP BY ALL
)
SELECT drug_class, week_start,
       CASE WHEN week_start >= DATE '2020-03-23' THEN 'COVID-19' ELSE 'Pre-COVID-19' END AS period,
       count(*) FILTER (this_week) AS patients,
       count(*) FILTER (this_week AND NOT earlier) AS started,
       count(*) FILTER (this_week AND last_week) AS continued,
       count(*) FILTER (this_week AND earlier AND NOT last_week) AS resumed,
       count(*) FILTER (last_week AND NOT this_week) AS lapsed
FROM treated
GROUP BY drug_class, week_start

-- Each specialty's weekly operations from the cut-off on, against its earlier weekly mean.
WITH performed AS (
    SELECT tfc_name, date_trunc('week', o.start_date) AS week
    FROM (
        SELECT *, row_number() OVER () AS operation
        FROM ($clean_theatre)
        WHERE procedure_cancelled = 0 AND procedure_not_performed = 0
    ) o
    LEFT JOIN ($patient_day_spine) d ON d.project_id = o.project_id AND d.date = o.start_date
    WHERE o.start_date BETWEEN DATE '2019-04-29' AND DATE '2020-08-30'
    QUALIFY row_number() OVER (
        PARTITION BY operation
        ORDER BY o.start_datetime BETWEEN d.start_datetime AND d.end_datetime DESC, d.start_datetime DESC, adms_id DESC
    ) = 1
), weeks AS (
    SELECT tfc_name, monday::DATE AS week_start, count(*) FILTER (week = monday) AS operations,
           count(*) FILTER (week < DATE '2020-03-23') / ((DATE '2020-03-23' - DATE '2019-04-29') / 7) AS usual
    FROM performed
    JOIN generate_series(DATE '2020-03-23', DATE '2020-08-24', INTERVAL 7 DAY) AS mondays(monday) ON true
    GROUP BY tfc_name, monday
)
SELECT *, sum(usual - operations) OVER (PARTITION BY tfc_name ORDER BY week_start) AS backlog FROM weeks

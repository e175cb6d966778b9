-- Where the orders, doses and bookings lie relative to the patient's stays.
WITH happenings AS (
    SELECT *, row_number() OVER () AS event
    FROM (
        SELECT 'order' AS source, project_id, start_datetime AS moment FROM patient_medication_orders
        UNION ALL SELECT 'dose', project_id, start_datetime FROM patient_medication_admins
        UNION ALL SELECT 'theatre', project_id, start_datetime FROM patient_theatre_list
    )
    WHERE project_id IS NOT NULL AND moment IS NOT NULL
), placed AS (
    SELECT source, event, count(*) FILTER (moment BETWEEN start_datetime AND end_datetime) AS containing,
           CASE WHEN containing > 1 THEN 'several_stays'
                WHEN containing = 1 THEN 'one_stay'
                WHEN bool_or(moment::DATE BETWEEN start_date AND end_datetime::DATE) THEN 'date_only'
                WHEN count(adms_id) > 0 THEN 'outside_stays'
                ELSE 'no_stay' END AS outcome
    FROM happenings
    LEFT JOIN ($clean_admissions) USING (project_id)
    GROUP BY source, event
)
SELECT source, outcome, count(event) AS n_events,
       count(event) / nullif(sum(count(event)) OVER (PARTITION BY source), 0) AS share
FROM (VALUES ('order'), ('dose'), ('theatre')) AS sources(source)
JOIN (VALUES ('several_stays'), ('one_stay'), ('date_only'), ('outside_stays'), ('no_stay')) AS o(outcome) ON true
LEFT JOIN placed USING (source, outcome)
GROUP BY source, outcome

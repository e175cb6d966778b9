-- Daily occupancy per service before and after the amendments.
WITH versions AS (
    SELECT false AS amended, * FROM ($unamended_stays)
    UNION ALL BY NAME
    SELECT true AS amended, * FROM ($merge_admission_amendments)
), spans AS (
    SELECT *, coalesce(end_datetime, max(start_datetime) OVER (PARTITION BY amended))::DATE AS last_day FROM versions
)
SELECT date, hospital_service, count(*) FILTER (NOT amended) AS patient_days_before,
       count(*) FILTER (amended) AS patient_days, patient_days - patient_days_before AS difference
FROM (SELECT *, unnest(generate_series(start_datetime::DATE, last_day, INTERVAL 1 DAY))::DATE AS date FROM spans)
GROUP BY date, hospital_service

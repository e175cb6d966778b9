-- Thirty-day readmission per specialty and period.
WITH stays AS ($clean_admissions),
index_stays AS (
    SELECT tfc_name, original_end_date >= DATE '2020-03-23' AS later,
           EXISTS (SELECT 1 FROM stays n
                   WHERE n.project_id = s.project_id AND n.patient_class = 'Inpatient'
                       AND n.start_datetime > s.end_datetime AND n.start_date <= s.original_end_date + 30) AS came_back
    FROM stays s
    WHERE patient_class = 'Inpatient' AND original_end_date + 30 <= (SELECT max(start_date) FROM stays)
)
SELECT tfc_name, period, count(*) AS discharges, count(*) FILTER (came_back) AS readmitted,
       readmitted / discharges AS rate
FROM index_stays
JOIN ($periods) USING (later)
GROUP BY tfc_name, period

-- Linked operations per date and patient class.
SELECT date, patient_class, count(*) AS theatre_encounter FROM ($admission_theatre) GROUP BY ALL

-- Admissions numbered in file order and in time order.
SELECT src_row, start_datetime, row_number() OVER (ORDER BY src_row) AS file_position,
       row_number() OVER (ORDER BY start_datetime NULLS LAST, src_row) AS time_position
FROM patient_hospital_admissions

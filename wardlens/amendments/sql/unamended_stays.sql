-- The last complete entry of each stay number in the admissions extract.
SELECT encounter_key, * EXCLUDE (src_row, encounter_key)
FROM patient_hospital_admissions
WHERE encounter_key IS NOT NULL AND project_id IS NOT NULL AND start_datetime IS NOT NULL
QUALIFY src_row = max(src_row) OVER (PARTITION BY encounter_key)

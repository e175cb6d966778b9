-- The latest valid amendment of each stay.
SELECT * FROM admission_amendments
WHERE encounter_key IS NOT NULL
    AND (change_type = 'delete' OR change_type = 'upsert' AND project_id IS NOT NULL AND start_datetime IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY encounter_key ORDER BY changed_at DESC, amendment_id DESC) = 1

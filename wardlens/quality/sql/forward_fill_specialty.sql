-- Each consultant's main specialty, carried forward in the order of the extract.
SELECT src_row, consultant_code, last_value(spect_nat_code IGNORE NULLS) OVER so_far AS spect_nat_code,
       last_value(spect_nat_name IGNORE NULLS) OVER so_far AS spect_nat_name
FROM patient_episodes
WINDOW so_far AS (PARTITION BY consultant_code ORDER BY src_row)

-- Cohort totals and headline changes as text.
SELECT *
FROM (
    SELECT patient_class, strftime(last_admission_date, '%d %B %Y') AS last_admission_date,
           format('{:,}', COLUMNS(* EXCLUDE (patient_class, last_admission_date)))
    FROM ($cohort_totals)
)
UNPIVOT INCLUDE NULLS (text FOR figure IN (COLUMNS(* EXCLUDE (patient_class))))
UNION ALL
SELECT patient_class, variable,
       format('{} {:,}%, from {:,.1f} to {:,.1f}', CASE WHEN relative_change < 0 THEN 'down' ELSE 'up' END,
              round((change_size * 100)::DECIMAL(38, 6))::BIGINT, round(median_before::DECIMAL(38, 6), 1)::DOUBLE,
              round(median_after::DECIMAL(38, 6), 1)::DOUBLE)
FROM ($headline_changes)

-- Orders of real drugs, with calendar features.
WITH dated AS (
    SELECT *, start_datetime::DATE AS start_date
    FROM patient_medication_orders
    WHERE project_id IS NOT NULL AND start_datetime IS NOT NULL
)
SELECT *, dayname(start_date) AS start_dow, week(start_date)::INT AS start_week,
       month(start_date)::INT AS start_month, year(start_date)::INT AS start_year,
       date_trunc('month', start_date)::DATE AS start_year_month,
       (isodow(start_date) < 6 AND start_date NOT IN (SELECT holiday_date FROM bank_holidays))::INT AS working_day,
       min(start_date) OVER (PARTITION BY year(start_date), week(start_date)) AS first_day_of_week
FROM dated
-- Entries of the prescribing system that are not drugs.
QUALIFY NOT regexp_matches(drug_name,
    'DUMMY DRUG|METHOTREXATE LEVEL|BREAST MILK|VENTILATOR ERX|DELIVERY|TABLET CUTTER|'
    || 'ANCILLARIES AND FRIDGE|LSD PUMP RENTAL|LANCETS|TABLET CRUSHER')

-- The two periods of the study.
SELECT * FROM (VALUES (false, 'Pre-COVID-19'), (true, 'COVID-19')) AS periods(later, period)

-- Each drug's daily doses without gaps.
WITH given AS (
    SELECT drug_code, start_datetime::DATE AS date
    FROM patient_medication_admins
    WHERE drug_code IS NOT NULL AND start_datetime IS NOT NULL
), daily_counts AS (
    SELECT d.drug_code AS series, d.date, count(g.date) AS n
    FROM (
        SELECT drug_code, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM given
        GROUP BY drug_code
    ) d
    LEFT JOIN given g ON g.drug_code = d.drug_code AND g.date = d.date
    GROUP BY ALL
)
SELECT series AS drug_code, date, n AS doses, roll_mean FROM ($centred_mean_of_seven)

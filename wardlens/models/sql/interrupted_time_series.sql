-- A least-squares line with a step and a turn at the cut-off, per patient class and drug class.
WITH points AS (
    SELECT patient_class, drug_class, rate, date - DATE '2020-03-23' AS t, covid::INT AS c
    FROM ($therapeutic_class_rate)
    WHERE patient_class IS NOT NULL AND rate IS NOT NULL AND date BETWEEN DATE '2019-04-23' AND DATE '2020-09-05'
), fits AS (
    SELECT patient_class, drug_class,
           regr_intercept(rate, t) FILTER (c = 0) AS b0, regr_slope(rate, t) FILTER (c = 0) AS b1,
           regr_intercept(rate, t) FILTER (c = 1) - b0 AS b2, regr_slope(rate, t) FILTER (c = 1) - b1 AS b3
    FROM points
    GROUP BY patient_class, drug_class
    HAVING sum(c) >= 2 AND sum(1 - c) >= 2
), results AS (
    SELECT patient_class, drug_class, count(*) AS n_days,
           list_transform([b0, b1, b2, b3, sqrt(avg((rate - b0 - b1 * t - b2 * c - b3 * c * t) ** 2))],
                          lambda x: CASE WHEN abs(x) < 1e-9 THEN 0 ELSE x END) AS b
    FROM points
    LEFT JOIN fits USING (patient_class, drug_class)
    GROUP BY patient_class, drug_class, b0, b1, b2, b3
)
SELECT patient_class, drug_class, n_days, b[1] AS intercept, b[2] AS trend, b[3] AS level_change,
       b[4] AS trend_change, b[5] AS rmse
FROM results

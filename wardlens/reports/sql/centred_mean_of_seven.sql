-- Adds the centred seven-row mean to daily_counts (series, date, n).
SELECT series, date, n, CASE WHEN count(*) OVER nearby = 7 THEN avg(n) OVER nearby END AS roll_mean
FROM daily_counts
WINDOW nearby AS (PARTITION BY series ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)

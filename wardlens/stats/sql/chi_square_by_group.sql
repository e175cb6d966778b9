-- The chi-square test for each grp of level_observations (grp, later, level).
WITH levels AS (
    SELECT grp, level, count(*) FILTER (NOT later) AS n_before, count(*) FILTER (later) AS n_after
    FROM level_observations
    WHERE level IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT *, (n_before + n_after) * sum(n_before) OVER g / sum(n_before + n_after) OVER g AS e_before,
           (n_before + n_after) * sum(n_after) OVER g / sum(n_before + n_after) OVER g AS e_after,
           CASE WHEN count(*) OVER g = 2 THEN 0.5 ELSE 0 END AS correction
    FROM levels
    WINDOW g AS (PARTITION BY grp)
), tested AS (
    SELECT grp, (count(*) - 1)::INT AS df, min(least(e_before, e_after)) < 5 AS low_expected,
           sum(greatest(abs(n_before - e_before) - correction, 0) ** 2 / e_before
               + greatest(abs(n_after - e_after) - correction, 0) ** 2 / e_after) AS chi_square,
           flatten(list([n_before, n_after] ORDER BY level)) AS cells
    FROM expected
    WHERE e_before > 0 AND e_after > 0
    GROUP BY grp
    HAVING count(*) > 1
)
SELECT grp, chi_square AS statistic, df, $chi_square_tail AS p_value, low_expected, cells FROM tested

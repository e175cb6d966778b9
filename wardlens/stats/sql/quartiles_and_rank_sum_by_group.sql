-- Quartiles per period and the rank-sum test, for each grp of observations (grp, later, value).
SELECT g.grp, period, count(value) AS n, count(o.later) - count(value) AS n_missing,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS p75,
       any_value(statistic) AS statistic, any_value(p_value) AS p_value
FROM (SELECT DISTINCT grp FROM observations) g
JOIN ($periods) p ON true
LEFT JOIN observations o ON o.grp = g.grp AND o.later = p.later
LEFT JOIN ($rank_sum_by_group) t ON t.grp = g.grp
GROUP BY g.grp, period

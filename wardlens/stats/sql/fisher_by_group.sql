-- Fisher's two-sided test for each grp of two_by_two (grp, a, b, c, d), over every possible table.
WITH candidates AS (
    SELECT *, unnest(range(-least(a, d), least(b, c) + 1)) AS moved
    FROM two_by_two
    WHERE least(a + b, c + d, a + c, b + d) > 0
), chances AS (
    SELECT grp, moved,
           lgamma(a + b + 1) + lgamma(c + d + 1) + lgamma(a + c + 1) + lgamma(b + d + 1)
           - lgamma(a + b + c + d + 1) - lgamma(a + moved + 1) - lgamma(b - moved + 1)
           - lgamma(c - moved + 1) - lgamma(d + moved + 1) AS log_chance
    FROM candidates
)
SELECT t.grp, least(1, sum(exp(t.log_chance))) AS p_value
FROM chances t
JOIN chances observed ON observed.grp = t.grp AND observed.moved = 0
WHERE t.log_chance <= observed.log_chance + ln(1.0000001)
GROUP BY t.grp

-- The two-sided rank-sum test for each grp of observations (grp, later, value).
WITH RECURSIVE ranked AS (
    SELECT *, count(*) OVER (PARTITION BY grp, value) AS ties,
           rank() OVER (PARTITION BY grp ORDER BY value) + (ties - 1) / 2 AS mid_rank
    FROM observations
    WHERE value IS NOT NULL
), samples AS (
    SELECT grp, count(*) FILTER (NOT later) AS n1, count(*) FILTER (later) AS n2,
           sum(mid_rank) FILTER (NOT later) - n1 * (n1 + 1) / 2 AS u,
           sum(ties::DOUBLE * ties - 1) AS tie_term,
           CASE WHEN n1 = 0 OR n2 = 0 OR min(value) = max(value) THEN NULL
                WHEN n1 < 50 AND n2 < 50 AND tie_term = 0 THEN 'exact' ELSE 'normal' END AS method
    FROM ranked
    GROUP BY grp
), arrangements(n1, n2, placed, ways) AS (
    -- ways[k + 1] is the number of rank orders with U = k, once `placed` earlier values are placed.
    SELECT DISTINCT n1, n2, 0, list_transform(range(n1 * n2 // 2 + 1), lambda k: (k = 0)::HUGEINT)
    FROM samples
    WHERE method = 'exact'
    UNION ALL
    SELECT n1, n2, placed + 1,
           list_transform(range(1, len(ways) + 1), lambda k:
               list_sum(ways[(k - 1) % (placed + 1) + 1 : k : placed + 1])
               - CASE WHEN k > n2 + placed + 1
                      THEN list_sum(ways[(k - n2 - 1) % (placed + 1) + 1 : k - n2 - placed - 1 : placed + 1])
                      ELSE 0 END)
    FROM arrangements
    WHERE placed < n1
), scored AS (
    SELECT s.*, ways, 1 AS df,
           CASE WHEN method = 'normal' THEN
               greatest(abs(u - s.n1 * s.n2 / 2) - 0.5, 0) ** 2
               / (s.n1 * s.n2 / 12 * (s.n1 + s.n2 + 1 - tie_term / ((s.n1 + s.n2) * (s.n1 + s.n2 - 1))))
           END AS chi_square
    FROM samples s
    LEFT JOIN arrangements a ON a.n1 = s.n1 AND a.n2 = s.n2 AND a.placed = s.n1
)
SELECT grp, n1, n2, CASE WHEN method IS NOT NULL THEN u END AS statistic, method,
       CASE method
           WHEN 'exact' THEN least(1, 2 * list_sum(ways[1 : least(u, n1 * n2 - u)::INT + 1])::DOUBLE
                                      / exp(lgamma(n1 + n2 + 1) - lgamma(n1 + 1) - lgamma(n2 + 1)))
           WHEN 'normal' THEN $chi_square_tail
       END AS p_value
FROM scored

WITH rules(host, path, verdict) AS (
    VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
),
urls AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT urls.*, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM urls
LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict
    FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rules.host || rules.path) DESC
    LIMIT 1
) AS best ON true

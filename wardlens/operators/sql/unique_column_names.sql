-- Names the rows of class_names (prefix, class_name) one by one, each taking the first free name.
WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (ORDER BY class_name, prefix) AS turn,
           rtrim(lower(regexp_replace(prefix || '_' || class_name, '[^A-Za-z0-9]+', '_', 'g')), '_') AS base
    FROM class_names
), naming(turn, taken) AS (
    SELECT 0::BIGINT, []::VARCHAR[]
    UNION ALL
    SELECT q.turn, list_append(taken, list_filter(
               [base] || list_transform(range(2, q.turn + 2), lambda k: base || '_' || k),
               lambda choice: NOT list_contains(taken, choice))[1])
    FROM naming n JOIN queue q ON q.turn = n.turn + 1
)
SELECT prefix, class_name, taken[turn] AS column_name FROM queue JOIN naming USING (turn)

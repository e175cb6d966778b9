-- Each raw admission line with its status and, if that is 'ok', its typed fields.
WITH split AS (
    SELECT file_name, line_no,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){9}') AS well_formed,
           list_transform(
               regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(nullif(trim(
                   CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END,
                   ' '), ''), 'NA')) AS f
    FROM admission_csv_lines
    WHERE line_no <> 1 AND trim(line, ' ') <> ''
), typed AS (
    SELECT *,
           list_transform(f[1:2], lambda v:
               CASE WHEN regexp_full_match(v, '[0-9]+') THEN try_cast(v AS BIGINT) END) AS ids,
           list_transform(f[3:4], lambda v:
               CASE WHEN strftime(try_strptime(v, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = v
                    THEN try_strptime(v, '%Y-%m-%d %H:%M:%S') END) AS times
    FROM split
), judged AS (
    SELECT *,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN list_count(ids) + list_count(times) < list_count(f[1:4]) THEN 'bad_value'
                WHEN ids[1] IS NULL OR times[1] IS NULL THEN 'missing_required'
                ELSE 'ok' END AS status
    FROM typed
)
SELECT j.file_name, j.line_no, j.status, ok.ids[1] AS project_id, ok.ids[2] AS encounter_key,
       ok.times[1] AS start_datetime, ok.times[2] AS end_datetime, ok.f[5] AS patient_class,
       ok.f[6] AS hospital_service, ok.f[7] AS admission_type, ok.f[8] AS admission_source,
       ok.f[9] AS principal_problem
FROM judged j
LEFT JOIN judged ok ON ok.file_name = j.file_name AND ok.line_no = j.line_no AND ok.status = 'ok'

-- Teams of consultants connected by sharing at least two stays.
WITH RECURSIVE involved AS (
    SELECT DISTINCT project_id, encounter_key, consultant_code
    FROM patient_episodes
    WHERE project_id IS NOT NULL AND encounter_key IS NOT NULL AND consultant_code IS NOT NULL
), links AS (
    SELECT a.consultant_code AS one, b.consultant_code AS other
    FROM involved a
    JOIN involved b USING (project_id, encounter_key)
    WHERE one <> other
    GROUP BY ALL
    HAVING count(*) > 1
), reachable(consultant_code, colleague) AS (
    SELECT consultant_code, consultant_code FROM involved
    UNION
    SELECT consultant_code, other FROM reachable JOIN links ON one = colleague
)
SELECT consultant_code, min(colleague) AS team, count(*) AS team_size,
       (SELECT count(*) FROM links WHERE one = consultant_code) AS partners
FROM reachable
GROUP BY consultant_code

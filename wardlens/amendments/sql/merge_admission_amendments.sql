-- The stays after each one's latest valid amendment.
WITH winners AS ($winning_amendments)
SELECT *, NULL::BIGINT AS amendment_id
FROM ($unamended_stays)
WHERE encounter_key NOT IN (SELECT encounter_key FROM winners)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, change_type) FROM winners WHERE change_type = 'upsert'

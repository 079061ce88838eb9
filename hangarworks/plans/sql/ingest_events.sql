-- uses: event_versions
SELECT * EXCLUDE (is_update, spelling, standing)
FROM event_versions
WHERE NOT is_update
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY standing) = 1

-- uses: event_versions, ingest_events
SELECT
    event_id,
    count(*) AS n_versions,
    min(v.record_loaded_at) AS first_loaded_at,
    kept.record_loaded_at AS kept_loaded_at,
    kept.status AS kept_status,
    count(DISTINCT v.status) = 2 AS status_differs
FROM event_versions v
JOIN ingest_events kept USING (event_id)
WHERE NOT is_update
GROUP BY ALL
HAVING count(*) > 1

-- uses: ingest_events
WITH known AS (
    SELECT
        *,
        TIMESTAMP '2024-07-01 00:00:00' AS horizon,
        coalesce(closed_at <= horizon, false) AS done
    FROM ingest_events
)
SELECT
    event_id,
    opened_at,
    if(done, closed_at, NULL) AS closed_at,
    if(done, 'Closed', 'Open') AS status,
    if(done, duration_hours, date_diff('second', opened_at, horizon) / 3600) AS observed_hours,
    if(done, exceeds_48h, NULL) AS exceeds_48h
FROM known
WHERE opened_at <= horizon

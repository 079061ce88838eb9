-- uses: ingest_events
SELECT
    event_type,
    count(*) FILTER (status = 'Open') AS n_open,
    count(*) FILTER (status = 'Closed') AS n_closed,
    avg((duration_hours > 48)::int) FILTER (status = 'Closed') AS share_over_48h
FROM ingest_events
GROUP BY event_type

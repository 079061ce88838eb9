-- uses: ingest_events
SELECT
    event_id,
    opened_at,
    row_number() OVER (ORDER BY opened_at, event_id) - 1 AS sequence_number,
    'EVT' || (100000 + sequence_number) AS surrogate_key
FROM ingest_events

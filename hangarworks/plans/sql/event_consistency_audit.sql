-- uses: ingest_events, ingest_components
SELECT event_id, 'closed_without_time' AS finding, base_code
FROM ingest_events WHERE status = 'Closed' AND closed_at IS NULL
UNION ALL
SELECT event_id, 'open_with_close_time', base_code
FROM ingest_events WHERE status = 'Open' AND closed_at IS NOT NULL
UNION ALL
SELECT event_id, 'component_on_other_aircraft', base_code
FROM ingest_events ANTI JOIN ingest_components USING (component_id, aircraft_tail)

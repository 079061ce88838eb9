-- uses: ingest_events, ingest_components, ingest_aircraft
SELECT e.*, c.component_class, coalesce(a.model, 'Unknown') AS model
FROM ingest_events e
JOIN ingest_components c ON c.component_id = e.component_id
JOIN ingest_aircraft a ON a.aircraft_tail = e.aircraft_tail

-- uses: ingest_events, ingest_aircraft
SELECT
    event_id,
    aircraft_tail,
    e.base_code,
    a.base_code AS home_base_code,
    base_name AS home_base_name,
    planned_staffing,
    e.base_code != a.base_code AS away_from_home
FROM ingest_events e
JOIN ingest_aircraft a USING (aircraft_tail)
JOIN bases ON bases.base_code = a.base_code

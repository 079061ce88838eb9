-- uses: event_rows, ingest_components, checked_flights
WITH mentions(source_table, reference_column, orphan_value) AS (
    SELECT 'components', 'aircraft_tail', aircraft_tail FROM component_rows
    UNION ALL SELECT 'events', 'aircraft_tail', aircraft_tail FROM event_rows WHERE NOT is_update
    UNION ALL SELECT 'events', 'component_id', component_id FROM event_rows WHERE NOT is_update
    UNION ALL SELECT 'flights', 'aircraft_tail', aircraft_tail FROM checked_flights
), loaded(reference_column, orphan_value) AS (
    SELECT 'aircraft_tail', aircraft_tail FROM ingest_aircraft
    UNION SELECT 'component_id', component_id FROM ingest_components
), listed(reference_column, orphan_value, cause) AS (
    SELECT 'aircraft_tail', aircraft_tail, 'rejected' FROM aircraft_rows
    UNION SELECT 'component_id', component_id, 'rejected' FROM component_rows
)
SELECT
    source_table, reference_column, orphan_value, count(*) AS n_records,
    coalesce(cause, 'unknown') AS cause
FROM mentions
ANTI JOIN loaded USING (reference_column, orphan_value)
LEFT JOIN listed USING (reference_column, orphan_value)
WHERE orphan_value IS NOT NULL
GROUP BY ALL

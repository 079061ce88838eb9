-- uses: checked_aircraft, checked_components, checked_events, checked_flights, checked_inventory
WITH counts(table_name, n_read, n_valid, n_keys) AS (
    SELECT 'dim_aircraft', count(*), count(*) - count(fault),
        count(DISTINCT aircraft_tail) FILTER (fault IS NULL)
    FROM checked_aircraft
    UNION ALL
    SELECT 'dim_component', count(*), count(*) - count(fault),
        count(DISTINCT component_id) FILTER (fault IS NULL)
    FROM checked_components
    UNION ALL
    SELECT 'fact_maintenance_events', count(*), count(*) - count(fault),
        count(DISTINCT event_id) FILTER (fault IS NULL)
    FROM checked_events WHERE NOT is_update
    UNION ALL
    SELECT 'fact_flight_hours', count(*), count(*) - count(rule_broken), NULL FROM checked_flights
    UNION ALL
    SELECT 'fact_inventory_snapshot', count(*), count(*) - count(fault), NULL FROM checked_inventory
), stages(table_name, stage, rows_in, rows_out) AS (
    SELECT table_name, 'validate', n_read, n_valid FROM counts
    UNION ALL
    SELECT table_name, 'dedupe', n_valid, n_keys FROM counts WHERE n_keys IS NOT NULL
)
SELECT *, rows_in - rows_out AS rows_quarantined, 'full_history_load' AS batch_id FROM stages

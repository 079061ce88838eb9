-- uses: build_dim_date, ingest_flight_hours, ingest_inventory, broken_rules, ingest_funnel
SELECT 'dim_base' AS table_name, count(*) AS row_count FROM bases
UNION ALL SELECT 'dim_aircraft', count(*) FROM ingest_aircraft
UNION ALL SELECT 'dim_component', count(*) FROM ingest_components
UNION ALL SELECT 'dim_date', count(*) FROM build_dim_date
UNION ALL SELECT 'fact_maintenance_events', count(*) FROM ingest_events
UNION ALL SELECT 'fact_flight_hours', count(*) FROM ingest_flight_hours
UNION ALL SELECT 'fact_inventory_snapshot', count(*) FROM ingest_inventory
UNION ALL SELECT 'quarantine', count(*) FROM broken_rules
UNION ALL SELECT 'data_quality_metrics', count(*) FROM ingest_funnel

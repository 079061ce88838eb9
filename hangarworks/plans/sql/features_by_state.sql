-- uses: ingest_events, upsert_event_updates, ingest_components
-- The features before and after the re-extracts are merged.
SELECT
    is_merged,
    event_id,
    component_id,
    opened_at,
    status,
    exceeds_48h,
    event_type,
    component_class,
    base_code,
    e.aircraft_tail,
    coalesce(priority_code, 'Unknown') AS priority_code,
    month(opened_at)::int AS month,
    component_age_hours,
    hours_since_overhaul,
    row_number() OVER (PARTITION BY is_merged, component_id ORDER BY opened_at, event_id) - 1
        AS prior_event_count
FROM (
    SELECT *, false AS is_merged FROM ingest_events
    UNION ALL
    SELECT *, true FROM upsert_event_updates
) e
JOIN ingest_components USING (component_id)

-- uses: checked_events
-- Accepted rows; of an event's versions the one with the lowest standing wins.
SELECT
    * EXCLUDE (fault),
    dense_rank() OVER (
        PARTITION BY event_id
        ORDER BY
            record_loaded_at DESC NULLS FIRST, component_id DESC, aircraft_tail DESC,
            base_code DESC, date_id DESC, event_type DESC, priority_code DESC, status DESC,
            opened_at DESC, closed_at DESC, hours_since_overhaul DESC, component_age_hours DESC,
            duration_hours DESC, staffing_level DESC, parts_backorder DESC, technician_id DESC,
            notes DESC, exceeds_48h DESC, batch_id DESC
    ) AS standing
FROM checked_events
WHERE fault IS NULL

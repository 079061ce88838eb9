-- The full extract and the re-extracts, with missing values as null.
SELECT
    CASE
        WHEN NOT list_contains($markers, COLUMNS(* EXCLUDE (batch_id, is_update)))
        THEN COLUMNS(* EXCLUDE (batch_id, is_update))
    END,
    batch_id,
    is_update
FROM (
    SELECT *, 'full_history_load' AS batch_id, false AS is_update FROM raw_events
    UNION ALL BY NAME
    SELECT *, true AS is_update FROM raw_event_updates
)

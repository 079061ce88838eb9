-- uses: classed_events
SELECT *
FROM classed_events
QUALIFY row_number() OVER (PARTITION BY component_id ORDER BY opened_at DESC, event_id DESC) = 1

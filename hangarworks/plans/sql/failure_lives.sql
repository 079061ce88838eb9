-- uses: classed_events
SELECT component_class, model, base_code, hours_since_overhaul AS hours
FROM classed_events
WHERE event_type = 'Unscheduled' AND hours_since_overhaul > 0

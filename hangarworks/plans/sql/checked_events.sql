-- uses: event_rows, readings, ingest_aircraft, ingest_components
SELECT
    r.event_id,
    r.component_id,
    r.aircraft_tail,
    aliases.base_code,
    strftime(opened.as_time, '%Y%m%d')::int AS date_id,
    r.event_type,
    CASE WHEN r.priority_code IN ('Routine', 'Priority', 'AOG') THEN r.priority_code END
        AS priority_code,
    r.status,
    opened.as_time AS opened_at,
    closed.as_time AS closed_at,
    run.as_number AS hours_since_overhaul,
    age.as_number AS component_age_hours,
    date_diff('second', opened.as_time, closed.as_time) / 3600 AS duration_hours,
    staffing.as_number AS staffing_level,
    CASE lower(flag.bare) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS parts_backorder,
    r.technician_id,
    r.notes,
    loaded.as_time AS record_loaded_at,
    (closed.as_time > opened.as_time + INTERVAL 48 HOURS)::int AS exceeds_48h,
    r.batch_id,
    r.is_update,
    aliases.spelling,
    CASE
        WHEN r.event_id IS NULL THEN ['missing_event_id', 'event_id', NULL]
        WHEN opened.as_time IS NULL THEN ['unparseable_date', 'opened_at', r.opened_at]
        WHEN closed.bare != '' AND closed.as_time IS NULL
            THEN ['unparseable_date', 'closed_at', r.closed_at]
        WHEN aircraft.aircraft_tail IS NULL
            THEN ['orphan_aircraft_reference', 'aircraft_tail', r.aircraft_tail]
        WHEN components.component_id IS NULL
            THEN ['orphan_component_reference', 'component_id', r.component_id]
        WHEN aliases.base_code IS NULL THEN ['unknown_base_code', 'base_code', r.base_code]
        WHEN coalesce(run.as_number, -1) < 0
            THEN ['negative_hours_since_overhaul', 'hours_since_overhaul', r.hours_since_overhaul]
        WHEN closed.as_time < opened.as_time THEN ['closed_before_opened', 'closed_at', r.closed_at]
        WHEN coalesce(r.event_type, '') NOT IN ('Unscheduled', 'Scheduled', 'Routine')
            THEN ['invalid_event_type', 'event_type', r.event_type]
        WHEN coalesce(r.status, '') NOT IN ('Open', 'Closed')
            THEN ['invalid_status', 'status', r.status]
    END AS fault
FROM event_rows r
LEFT JOIN readings opened ON opened.text = r.opened_at
LEFT JOIN readings closed ON closed.text = r.closed_at
LEFT JOIN readings loaded ON loaded.text = r.record_loaded_at
LEFT JOIN readings run ON run.text = r.hours_since_overhaul
LEFT JOIN readings age ON age.text = r.component_age_hours
LEFT JOIN readings staffing ON staffing.text = r.staffing_level
LEFT JOIN readings flag ON flag.text = r.parts_backorder
LEFT JOIN readings place ON place.text = r.base_code
LEFT JOIN base_aliases aliases ON aliases.spelling = lower(place.bare)
LEFT JOIN ingest_aircraft aircraft ON aircraft.aircraft_tail = r.aircraft_tail
LEFT JOIN ingest_components components ON components.component_id = r.component_id

-- uses: component_rows, readings, component_classes, ingest_aircraft
SELECT
    component_id,
    aircraft_tail,
    component_class,
    installed.as_date AS install_date,
    CASE
        WHEN component_id IS NULL THEN ['missing_component_id', NULL]
        WHEN known.component_class IS NULL THEN ['invalid_component_class', component_class]
        WHEN aircraft.aircraft_tail IS NULL THEN ['orphan_aircraft_reference', aircraft_tail]
        WHEN installed.as_date IS NULL THEN ['unparseable_date', r.install_date]
    END AS fault
FROM component_rows r
LEFT JOIN component_classes known USING (component_class)
LEFT JOIN ingest_aircraft aircraft USING (aircraft_tail)
LEFT JOIN readings installed ON installed.text = r.install_date

-- uses: class_lives, last_events, latest_stock
WITH fitted AS (
    SELECT
        a.base_code,
        c.component_class,
        CASE WHEN event_type != 'Unscheduled' THEN hours_since_overhaul ELSE 0 END AS run,
        CASE WHEN monthly_flight_hours > 0 THEN monthly_flight_hours ELSE 0 END AS ahead
    FROM ingest_components c
    JOIN ingest_aircraft a USING (aircraft_tail)
    LEFT JOIN last_events USING (component_id)
)
SELECT
    fitted.base_code,
    component_class,
    count(*) AS n_components,
    sum(1 - exp(pow(run / s, k) - pow((run + ahead) / s, k))) AS expected_failures,
    qty_available
FROM fitted
JOIN class_lives USING (component_class)
LEFT JOIN latest_stock stock
    ON stock.base_code = fitted.base_code AND part_category = component_class
GROUP BY ALL

-- uses: aircraft_rows, readings
SELECT
    aircraft_tail,
    base_code,
    model,
    entered.as_date AS entered_service_date,
    planned.as_number AS monthly_flight_hours,
    CASE
        WHEN aircraft_tail IS NULL THEN ['missing_aircraft_tail', NULL]
        WHEN entered.as_date IS NULL THEN ['unparseable_date', r.entered_service_date]
        WHEN bases.base_name IS NULL THEN ['unknown_base_code', base_code]
    END AS fault
FROM aircraft_rows r
LEFT JOIN bases USING (base_code)
LEFT JOIN readings entered ON entered.text = r.entered_service_date
LEFT JOIN readings planned ON planned.text = r.monthly_flight_hours

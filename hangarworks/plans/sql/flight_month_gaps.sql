-- uses: ingest_aircraft, ingest_flight_hours
SELECT aircraft_tail, due::date AS month_start, base_code
FROM ingest_aircraft a
JOIN generate_series(DATE '2022-04-01', DATE '2025-03-01', INTERVAL 1 MONTH) months(due)
    ON due >= entered_service_date
WHERE NOT EXISTS (
    FROM ingest_flight_hours f
    WHERE f.aircraft_tail = a.aircraft_tail AND date_trunc('month', f.month_start) = due
)

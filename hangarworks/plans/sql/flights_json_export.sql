-- uses: ingest_flight_hours
SELECT aircraft_tail, epoch_ms(month_start::timestamp) AS month_start, flight_hours
FROM ingest_flight_hours

-- uses: checked_flights
SELECT aircraft_tail, month_start, flight_hours, 'full_history_load' AS batch_id
FROM checked_flights
WHERE rule_broken IS NULL

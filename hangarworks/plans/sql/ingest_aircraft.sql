-- uses: checked_aircraft
SELECT * EXCLUDE (fault), 'full_history_load' AS batch_id
FROM checked_aircraft
WHERE fault IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY aircraft_tail
    ORDER BY base_code DESC, model DESC, entered_service_date DESC, monthly_flight_hours DESC
)

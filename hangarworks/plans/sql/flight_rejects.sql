-- uses: checked_flights
SELECT file_name, record_number, aircraft_tail AS record_key, rule_broken
FROM checked_flights
WHERE rule_broken IS NOT NULL

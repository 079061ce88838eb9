SELECT CASE WHEN NOT list_contains($markers, COLUMNS(*)) THEN COLUMNS(*) END
FROM raw_aircraft

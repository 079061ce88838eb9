-- uses: ingest_aircraft, ingest_flight_hours
SELECT
    aircraft_tail,
    year(month_start)::int AS year,
    base_code,
    count(DISTINCT month(month_start)) AS n_months,
    sum(flight_hours) AS flown_hours,
    n_months * monthly_flight_hours AS planned_hours,
    CASE WHEN planned_hours > 0 THEN flown_hours / planned_hours END AS utilisation
FROM (SELECT DISTINCT * FROM ingest_flight_hours) JOIN ingest_aircraft USING (aircraft_tail)
GROUP BY aircraft_tail, year, base_code, monthly_flight_hours

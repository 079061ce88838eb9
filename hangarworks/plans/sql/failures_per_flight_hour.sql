-- uses: classed_events, aircraft_utilisation
WITH failures AS (
    SELECT model, year(opened_at)::int AS year, count(*) AS n
    FROM classed_events WHERE event_type = 'Unscheduled' GROUP BY ALL
), flown AS (
    SELECT coalesce(model, 'Unknown') AS model, year, sum(flown_hours) AS hours
    FROM aircraft_utilisation JOIN ingest_aircraft USING (aircraft_tail) GROUP BY ALL
)
SELECT
    model,
    year,
    coalesce(n, 0) AS n_failures,
    coalesce(hours, 0) AS flown_hours,
    1000 * n_failures / nullif(hours, 0) AS failures_per_1000_hours
FROM failures FULL JOIN flown USING (model, year)

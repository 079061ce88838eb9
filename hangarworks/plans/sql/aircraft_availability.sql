-- uses: ingest_aircraft, ingest_events, build_dim_date
WITH grid AS (
    SELECT aircraft_tail, base_code, month_start, month_start + INTERVAL 1 MONTH AS month_end
    FROM ingest_aircraft,
        (SELECT DISTINCT date_trunc('month', date)::date AS month_start FROM build_dim_date)
    WHERE month_start >= date_trunc('month', entered_service_date)
), tickets AS (
    SELECT
        aircraft_tail, month_start, only_aog,
        greatest(opened_at, month_start) AS since,
        least(closed_at, month_end) AS till,
        max(till) OVER (
            PARTITION BY aircraft_tail, month_start, only_aog ORDER BY opened_at, event_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_till
    FROM grid JOIN ingest_events USING (aircraft_tail), (VALUES (false), (true)) kinds(only_aog)
    WHERE opened_at < month_end AND closed_at > month_start
        AND (NOT only_aog OR priority_code = 'AOG')
), added AS (
    SELECT *, greatest(date_diff('second', greatest(since, covered_till), till), 0) AS seconds
    FROM tickets
), occupied AS (
    SELECT
        aircraft_tail, month_start, base_code, month_end,
        coalesce(sum(seconds) FILTER (NOT only_aog), 0) / 3600 AS down_hours,
        coalesce(sum(seconds) FILTER (only_aog), 0) / 3600 AS aog_hours
    FROM grid LEFT JOIN added USING (aircraft_tail, month_start)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (month_end),
    1 - down_hours / date_diff('hour', month_start, month_end) AS availability,
    (
        SELECT count(*) FROM ingest_events e
        WHERE e.aircraft_tail = o.aircraft_tail AND closed_at IS NULL AND opened_at < month_end
    ) AS n_unclosed
FROM occupied o

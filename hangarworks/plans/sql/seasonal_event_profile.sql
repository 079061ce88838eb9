-- uses: ingest_events
WITH grid AS (
    SELECT event_type, unnest(range(1, 13))::int AS month
    FROM unnest(['Unscheduled', 'Scheduled', 'Routine']) kinds(event_type)
), observed AS (
    SELECT event_id, event_type, month(opened_at)::int AS month
    FROM ingest_events
    WHERE opened_at BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2025-01-01'
)
SELECT
    event_type,
    month,
    count(event_id) AS n_events,
    12 * n_events / nullif(sum(n_events) OVER (PARTITION BY event_type), 0) AS seasonal_index
FROM grid LEFT JOIN observed USING (event_type, month)
GROUP BY event_type, month

-- uses: classed_events
SELECT
    component_id, component_class,
    count(*) AS n_failures,
    max(opened_at) AS last_failure_at,
    avg(gap) AS mean_gap_days,
    min(gap) AS min_gap_days
FROM (
    SELECT *, date_diff('second', lag(opened_at) OVER history, opened_at) / 86400 AS gap
    FROM classed_events
    WHERE event_type = 'Unscheduled'
    WINDOW history AS (PARTITION BY component_id ORDER BY opened_at)
)
GROUP BY ALL
HAVING count(*) > 1

-- uses: classed_events
SELECT
    base_code, component_class, event_type,
    count(*) AS n_closed,
    quantile_cont(duration_hours, 0.5) AS median_hours,
    quantile_cont(duration_hours, 0.9) AS p90_hours,
    avg((duration_hours > 48)::int) AS share_over_48h
FROM classed_events
WHERE status = 'Closed' AND duration_hours IS NOT NULL
GROUP BY ALL

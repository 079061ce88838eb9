-- uses: classed_events, class_lives
WITH fitted AS (
    SELECT component_class, count(component_id) AS n_components
    FROM component_classes LEFT JOIN ingest_components USING (component_class) GROUP BY ALL
), observed AS (
    SELECT (date_diff('second', min(opened_at), max(opened_at)) // 86400) / 365.25::double AS years
    FROM ingest_events
)
SELECT
    component_class,
    n_components,
    count(*) FILTER (event_type = 'Unscheduled') AS n_failures,
    n_failures / nullif(n_components, 0) / nullif((SELECT years FROM observed), 0) AS failure_rate,
    quantile_cont(duration_hours, 0.5) FILTER (status = 'Closed') AS median_hours,
    quantile_cont(duration_hours, 0.9) FILTER (status = 'Closed') AS p90_hours,
    count(*) FILTER (event_type = 'Unscheduled' AND hours_since_overhaul > 0) AS n_fit,
    k AS weibull_shape,
    s AS weibull_scale,
    life_pattern
FROM fitted
LEFT JOIN classed_events USING (component_class)
LEFT JOIN class_lives USING (component_class)
GROUP BY component_class, n_components, k, s, life_pattern

-- uses: classed_events, build_dim_date
SELECT
    year, month, base_code, base_name, model, component_class,
    count(*) AS n_events,
    count(*) FILTER (status = 'Open') AS n_open,
    count(*) FILTER (event_type = 'Unscheduled') AS n_failures,
    count(*) FILTER (is_weekend = 1) AS n_weekend,
    avg(exceeds_48h) FILTER (status = 'Closed') AS share_over_48h
FROM classed_events JOIN build_dim_date USING (date_id) LEFT JOIN bases USING (base_code)
GROUP BY ALL

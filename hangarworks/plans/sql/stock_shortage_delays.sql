-- uses: classed_events, daily_stock
SELECT
    component_class,
    CASE WHEN n_lines IS NULL THEN 'unknown' WHEN qty_backorder > qty_available THEN 'short'
        ELSE 'stocked' END AS stock_state,
    count(*) AS n_closed,
    avg(exceeds_48h) AS share_over_48h,
    median(duration_hours) AS median_hours,
    avg(parts_backorder) AS backorder_share
FROM classed_events e
ASOF LEFT JOIN daily_stock s
    ON s.base_code = e.base_code AND part_category = component_class
    AND opened_at::date >= snapshot_date
WHERE status = 'Closed' AND duration_hours IS NOT NULL
GROUP BY ALL

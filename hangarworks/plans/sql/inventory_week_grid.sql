-- uses: ingest_inventory, component_classes
WITH dated AS (
    SELECT *, date_trunc('week', snapshot_date)::date AS week_start FROM ingest_inventory
), shelves AS (
    SELECT base_code, unnest((SELECT list(component_class) FROM component_classes)) AS part_category
    FROM bases
), grid AS (
    SELECT *, unnest((
        SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS) FROM dated
    ))::date AS week_start
    FROM shelves
)
SELECT
    base_code, part_category, week_start,
    count(snapshot_date) AS n_lines,
    sum(qty_available)::bigint AS qty_available,
    sum(qty_backorder)::bigint AS qty_backorder
FROM grid LEFT JOIN dated USING (base_code, part_category, week_start)
GROUP BY ALL

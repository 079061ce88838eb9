-- uses: ingest_inventory
SELECT
    base_code, part_category, snapshot_date,
    count(*) AS n_lines,
    sum(qty_available)::bigint AS qty_available,
    sum(qty_backorder)::bigint AS qty_backorder
FROM ingest_inventory
GROUP BY ALL

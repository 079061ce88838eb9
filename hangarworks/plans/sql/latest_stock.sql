-- uses: daily_stock
SELECT *
FROM daily_stock
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY base_code, part_category)

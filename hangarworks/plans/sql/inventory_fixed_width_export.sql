-- uses: ingest_inventory
SELECT concat(
    base_code, repeat(' ', 10 - length(base_code)),
    strftime(snapshot_date, '%m/%d/%Y'),
    rpad(part_category, 24, ' '),
    rpad(qty_available::varchar, 8, ' '),
    rpad(qty_backorder::varchar, 8, ' ')
) AS line_text
FROM ingest_inventory

-- uses: event_rows, readings
SELECT coalesce(r.base_code, '') AS raw_spelling, aliases.base_code, count(*) AS n_rows
FROM event_rows r
LEFT JOIN readings ON text = r.base_code
LEFT JOIN base_aliases aliases ON spelling = lower(bare)
WHERE NOT is_update
GROUP BY ALL

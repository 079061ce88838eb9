-- uses: event_rows, readings
SELECT
    column_name,
    CASE
        WHEN coalesce(bare, '') = '' THEN 'blank'
        WHEN as_time IS NULL THEN 'unreadable'
        WHEN bare LIKE '%/%' THEN 'us'
        WHEN regexp_matches(bare, '[A-Za-z]') THEN 'month_name'
        ELSE 'iso'
    END AS time_format,
    count(*) AS n_rows,
    min(as_time) AS earliest,
    max(as_time) AS latest
FROM (
    SELECT
        unnest(['opened_at', 'closed_at', 'record_loaded_at']) AS column_name,
        unnest([opened_at, closed_at, record_loaded_at]) AS text
    FROM event_rows
    WHERE NOT is_update
)
LEFT JOIN readings USING (text)
GROUP BY ALL

WITH cut AS (
    SELECT
        line_text,
        line_text[1:10] AS place,
        line_text[11:20] AS day,
        line_text[21:44] AS part_category,
        line_text[45:52] AS available,
        line_text[53:60] AS backorder
    FROM raw_inventory
), fields AS (
    SELECT regexp_replace(COLUMNS(*), $padding, '', 'g') FROM cut
)
SELECT
    base_code,
    try_strptime(day, '%m/%d/%Y')::date AS snapshot_date,
    part_category,
    try_cast(available AS int) AS qty_available,
    try_cast(backorder AS int) AS qty_backorder,
    place,
    CASE
        WHEN base_code IS NULL THEN ['unknown_base_code', place]
        WHEN NOT regexp_full_match(day, '\d\d?/\d\d?/\d{4}') OR coalesce(year(snapshot_date), 0) < 1
            THEN ['unparseable_date', day]
        WHEN NOT regexp_full_match(available, '[+-]?\d+')
            OR NOT regexp_full_match(backorder, '[+-]?\d+')
            THEN ['non_numeric_quantity', available || '/' || backorder]
    END AS fault
FROM fields
LEFT JOIN base_aliases ON spelling = lower(place)
WHERE line_text != ''

-- uses: ingest_aircraft
-- DuckDB forgives trailing commas and NaN, so these are looked for outside the strings.
WITH files AS (
    SELECT
        file_name,
        CASE
            WHEN json_valid(json_text)
                AND regexp_matches(json_text, '^\s*\[')
                AND NOT regexp_matches(
                    regexp_replace(json_text, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]|(?i)nan|inf'
                )
            THEN json_text
        END AS sound_text
    FROM raw_flight_files
), elements AS (
    SELECT file_name, generate_subscripts(items, 1) AS record_number, unnest(items) AS item
    FROM (SELECT file_name, json_extract(sound_text, '$[*]') AS items FROM files)
    UNION ALL
    SELECT file_name, 0, NULL FROM files WHERE sound_text IS NULL
), records AS (
    SELECT
        file_name,
        record_number::int AS record_number,
        CASE WHEN json_type(item, '$.aircraft_tail') = 'VARCHAR'
            THEN item ->> '$.aircraft_tail' END AS aircraft_tail,
        CASE WHEN json_type(item, '$.month_start') IN ('BIGINT', 'UBIGINT')
            THEN epoch_ms(try_cast(item ->> '$.month_start' AS bigint))::date END AS month_start,
        CASE WHEN json_type(item, '$.flight_hours') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(item ->> '$.flight_hours' AS double) END AS flight_hours
    FROM elements
)
SELECT
    records.*,
    CASE
        WHEN record_number = 0 THEN 'malformed_json'
        WHEN aircraft.aircraft_tail IS NULL THEN 'orphan_aircraft_reference'
        WHEN coalesce(flight_hours, -1) < 0 THEN 'negative_flight_hours'
        WHEN month_start IS NULL THEN 'unparseable_date'
    END AS rule_broken
FROM records
LEFT JOIN ingest_aircraft aircraft USING (aircraft_tail)

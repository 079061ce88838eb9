-- uses: event_rows
WITH figures AS (
    SELECT {
        n_rows: count(*),
        n_missing: count(*) - count(COLUMNS(*)),
        n_distinct: count(DISTINCT COLUMNS(*)),
        max_length: max(length(COLUMNS(*)))::int
    }
    FROM (SELECT * EXCLUDE (batch_id, is_update) FROM event_rows WHERE NOT is_update)
)
SELECT column_name, unnest(profile)
FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME column_name VALUE profile)

-- uses: ingest_events, build_dim_date
WITH grid AS (
    SELECT unnest((SELECT list(base_code) FROM bases)) AS base_code, date FROM build_dim_date
), event_days AS (
    SELECT
        base_code,
        opened_at,
        closed_at,
        unnest(generate_series(
            opened_at::date,
            least(closed_at::date, (SELECT max(date) FROM build_dim_date)),
            INTERVAL 1 DAY
        ))::date AS date
    FROM ingest_events
    WHERE status = 'Open' OR closed_at IS NOT NULL
), judged AS (
    SELECT *, (date + 1)::timestamp AS midnight, coalesce(closed_at >= midnight, true) AS is_open
    FROM event_days
)
SELECT
    base_code,
    date,
    count(*) FILTER (opened_at::date = date) AS n_opened,
    count(*) FILTER (closed_at::date = date) AS n_closed,
    count(*) FILTER (is_open) AS n_open,
    count(*) FILTER (is_open AND opened_at + INTERVAL 48 HOURS < midnight) AS n_overdue
FROM grid LEFT JOIN judged USING (base_code, date)
GROUP BY ALL

-- uses: ingest_events
SELECT
    strftime(date, '%Y%m%d')::int AS date_id,
    date,
    year(date)::int AS year,
    month(date)::int AS month,
    day(date)::int AS day,
    (isodow(date) - 1)::int AS day_of_week,
    monthname(date) AS month_name,
    quarter(date)::int AS quarter,
    (isodow(date) > 5)::int AS is_weekend
FROM (
    SELECT unnest(generate_series(min(opened_at)::date, max(opened_at)::date, INTERVAL 1 DAY))::date
        AS date
    FROM ingest_events
)

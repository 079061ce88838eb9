-- uses: event_versions
WITH sightings AS (
    SELECT DISTINCT event_id, record_loaded_at, status
    FROM event_versions WHERE record_loaded_at IS NOT NULL
), steps AS (
    SELECT
        *,
        row_number() OVER history AS step,
        status = 'Open' AND lag(status) OVER history = 'Closed' AS reopens
    FROM sightings
    WINDOW history AS (PARTITION BY event_id ORDER BY record_loaded_at, status DESC)
)
SELECT
    event_id,
    count(*) AS n_versions,
    count(*) FILTER (reopens) AS n_reopenings,
    min(record_loaded_at) FILTER (reopens) AS first_reopened_at,
    arg_max(status, step) AS last_status
FROM steps
GROUP BY event_id
HAVING n_reopenings > 0

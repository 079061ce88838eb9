-- uses: checked_events, event_versions
WITH offers AS (
    SELECT batch_id, event_id, min(standing) AS standing
    FROM event_versions WHERE is_update GROUP BY ALL
), contests AS (
    SELECT offers.*, min(earlier.standing) AS held
    FROM offers
    LEFT JOIN event_versions earlier
        ON earlier.event_id = offers.event_id
        AND (NOT earlier.is_update OR earlier.batch_id < offers.batch_id)
    GROUP BY ALL
), batches AS (
    SELECT batch_id, count(*) AS rows_in, count(fault) AS rows_rejected
    FROM checked_events WHERE is_update GROUP BY ALL
)
SELECT
    batch_id,
    rows_in,
    rows_rejected,
    rows_in - rows_rejected - count(event_id) AS rows_superseded,
    count(event_id) FILTER (held IS NULL) AS events_inserted,
    count(event_id) FILTER (standing < held) AS events_updated,
    count(event_id) FILTER (standing >= held) AS events_ignored
FROM batches LEFT JOIN contests USING (batch_id)
GROUP BY batch_id, rows_in, rows_rejected

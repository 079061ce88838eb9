-- uses: ranked_open_events, risk_scores
WITH queued AS (
    SELECT
        event_id,
        min(rank) FILTER (NOT is_merged) AS rank_before,
        min(rank) FILTER (is_merged) AS rank_after
    FROM ranked_open_events WHERE flagged GROUP BY event_id
)
SELECT
    queued.*,
    CASE
        WHEN rank_before IS NOT NULL AND rank_after IS NOT NULL THEN 'stayed'
        WHEN rank_after IS NOT NULL THEN 'entered'
        WHEN status = 'Closed' THEN 'closed'
        ELSE 'dropped'
    END AS movement,
    CASE WHEN status = 'Open' THEN risk_score END AS risk_score
FROM queued JOIN risk_scores USING (event_id)
WHERE is_merged

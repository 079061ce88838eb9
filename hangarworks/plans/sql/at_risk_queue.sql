-- uses: ranked_open_events, score_drivers
WITH worded AS (
    SELECT
        event_id,
        string_agg(
            printf('%s (%s%.2f)', feature, if(contribution >= 0, '+', '−'), abs(contribution)),
            ' · ' ORDER BY driver_rank
        ) AS phrases
    FROM score_drivers
    GROUP BY event_id
)
SELECT
    rank, event_id, aircraft_tail, component_class, base_code, priority_code, risk_score,
    coalesce(phrases, '—') AS top_drivers
FROM ranked_open_events LEFT JOIN worded USING (event_id)
WHERE NOT is_merged AND flagged

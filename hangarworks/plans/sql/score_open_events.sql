-- uses: ranked_open_events, score_drivers
-- Spark writes numbers below a thousandth with an exponent.
WITH listed AS (
    SELECT
        event_id,
        string_agg(
            concat(
                '{"feature":', to_json(feature), ',"contribution":',
                CASE
                    WHEN contribution != 0 AND abs(contribution) < 0.001
                        THEN printf('%.1fE-4', contribution * 10000)
                    ELSE contribution::varchar
                END,
                '}'
            ),
            ',' ORDER BY driver_rank
        ) AS entries
    FROM score_drivers
    GROUP BY event_id
)
SELECT
    event_id, component_id, aircraft_tail, base_code, component_class, opened_at, priority_code,
    risk_score, percentile_rank, concat('[', entries, ']') AS top_drivers_json, 1 AS model_version
FROM ranked_open_events LEFT JOIN listed USING (event_id)
WHERE NOT is_merged

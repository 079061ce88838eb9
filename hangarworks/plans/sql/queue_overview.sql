-- uses: ranked_open_events
SELECT
    count(*) AS n_open,
    10 AS capacity_pct,
    count(*) FILTER (flagged) AS n_flagged,
    'Logistic Regression' AS model_label,
    max(risk_score) AS highest_score,
    min(risk_score) FILTER (flagged) AS lowest_flagged_score,
    min(risk_score) AS lowest_score
FROM ranked_open_events
WHERE NOT is_merged
HAVING count(*) > 0

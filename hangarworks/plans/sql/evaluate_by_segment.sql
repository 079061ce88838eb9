-- uses: held_out_scores, evaluate_stored_model
SELECT
    base_code,
    component_class,
    count(*) AS n_test,
    avg(exceeds_48h) AS base_rate,
    avg(risk_score) AS mean_score,
    coalesce(avg(hit_rate) FILTER (exceeds_48h = 1), 0) AS pr_auc,
    count(*) FILTER (flagged) AS n_flagged,
    count(*) FILTER (flagged AND exceeds_48h = 1) AS n_caught
FROM (
    SELECT
        *,
        avg(exceeds_48h) OVER (PARTITION BY base_code, component_class ORDER BY risk_score DESC)
            AS hit_rate,
        risk_score >= (SELECT operating_threshold FROM evaluate_stored_model) AS flagged
    FROM held_out_scores
)
GROUP BY ALL

-- uses: held_out_scores
-- Average precision is the mean, over the long repairs, of the precision at their score.
SELECT
    count(*) AS n_test,
    avg(exceeds_48h) AS base_rate,
    coalesce(avg(hit_rate) FILTER (exceeds_48h = 1), 0) AS pr_auc,
    threshold AS operating_threshold,
    avg((risk_score >= threshold)::int) AS flagged_fraction,
    avg(exceeds_48h) FILTER (risk_score >= threshold) AS precision_at_threshold,
    coalesce(avg((risk_score >= threshold)::int) FILTER (exceeds_48h = 1), 0) AS recall_at_threshold
FROM (
    SELECT
        *,
        avg(exceeds_48h) OVER (ORDER BY risk_score DESC) AS hit_rate,
        (SELECT quantile_cont(risk_score, 0.9) FROM held_out_scores) AS threshold
    FROM held_out_scores
)
GROUP BY threshold

-- uses: held_out_scores
SELECT DISTINCT
    dense_rank() OVER downwards AS step,
    risk_score AS threshold,
    count(*) OVER downwards AS n_flagged,
    (sum(exceeds_48h) OVER downwards)::bigint AS n_caught,
    n_caught / n_flagged AS "precision",
    n_caught / greatest(sum(exceeds_48h) OVER (), 1) AS recall
FROM held_out_scores
WINDOW downwards AS (ORDER BY risk_score DESC)

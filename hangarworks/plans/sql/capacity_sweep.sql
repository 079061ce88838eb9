-- uses: held_out_scores
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (ORDER BY risk_score DESC, event_id) AS place,
        count(*) OVER () AS n,
        sum(exceeds_48h) OVER () AS n_long
    FROM held_out_scores
)
SELECT
    pct::int AS capacity_pct,
    count(*) AS n_flagged,
    min(risk_score) AS lowest_score,
    sum(exceeds_48h)::bigint AS n_caught,
    n_caught / n_flagged AS "precision",
    n_caught / greatest(n_long, 1) AS recall
FROM ranked JOIN range(1, 101) capacities(pct) ON (place - 1) * 100 < n * pct
GROUP BY pct, n_long

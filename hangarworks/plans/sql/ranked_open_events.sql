-- uses: risk_scores
SELECT
    *,
    count(*) OVER (PARTITION BY is_merged) AS n_open,
    row_number() OVER (PARTITION BY is_merged ORDER BY risk_score DESC, event_id) AS rank,
    rank <= ceil(n_open / 10) AS flagged,
    (rank() OVER upwards + count(*) OVER upwards) / 2 / n_open AS percentile_rank
FROM risk_scores
WHERE status = 'Open'
WINDOW upwards AS (PARTITION BY is_merged ORDER BY risk_score)

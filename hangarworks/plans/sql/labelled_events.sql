-- uses: build_features
SELECT
    *,
    min(opened_at) OVER () + INTERVAL 2 YEARS AS cutoff,
    if(opened_at < cutoff, 'train', 'test') AS split
FROM build_features
WHERE status = 'Closed' AND exceeds_48h IS NOT NULL

-- uses: labelled_events
SELECT
    split,
    cutoff,
    count(*) AS n_rows,
    sum(exceeds_48h)::bigint AS n_positive,
    avg(exceeds_48h) AS base_rate,
    min(opened_at) AS first_opened_at,
    max(opened_at) AS last_opened_at,
    if(split = 'train', n_rows / nullif(2 * n_positive, 0), NULL) AS weight_positive,
    if(split = 'train', n_rows / nullif(2 * (n_rows - n_positive), 0), NULL) AS weight_negative
FROM labelled_events
GROUP BY split, cutoff

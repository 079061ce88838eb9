-- uses: ranked_open_events
SELECT
    base_code,
    row_number() OVER (PARTITION BY base_code ORDER BY rank) AS base_rank,
    event_id,
    aircraft_tail,
    component_class,
    risk_score,
    count(*) OVER (PARTITION BY base_code) AS n_open,
    flagged AS in_fleet_queue
FROM ranked_open_events
WHERE NOT is_merged
QUALIFY base_rank <= ceil(count(*) OVER (PARTITION BY base_code) / 10)

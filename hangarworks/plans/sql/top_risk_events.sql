-- uses: ranked_open_events
SELECT rank::int AS rank, event_id, aircraft_tail, component_class, risk_score
FROM ranked_open_events
WHERE NOT is_merged AND rank <= 10

-- uses: ranked_open_events
SELECT rank, event_id, risk_score, flagged FROM ranked_open_events WHERE NOT is_merged

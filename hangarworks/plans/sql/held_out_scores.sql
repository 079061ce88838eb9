-- uses: labelled_events, risk_scores
SELECT labelled_events.*, risk_score
FROM labelled_events JOIN risk_scores USING (event_id)
WHERE split = 'test' AND NOT is_merged

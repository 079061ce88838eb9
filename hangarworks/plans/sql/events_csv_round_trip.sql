-- uses: event_rows
SELECT * EXCLUDE (batch_id, is_update) FROM event_rows WHERE NOT is_update

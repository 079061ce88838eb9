-- uses: checked_events
SELECT event_id AS record_key, fault[1] AS rule_broken, fault[2] AS bad_field, fault[3] AS bad_value
FROM checked_events
WHERE fault IS NOT NULL AND NOT is_update

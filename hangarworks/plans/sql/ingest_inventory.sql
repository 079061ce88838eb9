-- uses: checked_inventory
SELECT * EXCLUDE (place, fault), 'full_history_load' AS batch_id
FROM checked_inventory
WHERE fault IS NULL

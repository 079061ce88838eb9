-- uses: register_rejects, event_rejects, flight_rejects, inventory_rejects
SELECT source_table, record_key, rule_broken FROM register_rejects
UNION ALL SELECT 'events', record_key, rule_broken FROM event_rejects
UNION ALL SELECT 'flights', record_key, rule_broken FROM flight_rejects
UNION ALL SELECT 'inventory', record_key, rule_broken FROM inventory_rejects

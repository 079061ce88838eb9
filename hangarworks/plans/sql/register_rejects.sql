-- uses: checked_aircraft, checked_components
SELECT source_table, record_key, fault[1] AS rule_broken, fault[2] AS bad_value
FROM (
    SELECT 'aircraft' AS source_table, aircraft_tail AS record_key, fault FROM checked_aircraft
    UNION ALL
    SELECT 'components', component_id, fault FROM checked_components
)
WHERE fault IS NOT NULL

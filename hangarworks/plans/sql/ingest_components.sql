-- uses: checked_components
SELECT * EXCLUDE (fault), 'full_history_load' AS batch_id
FROM checked_components
WHERE fault IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY component_id ORDER BY aircraft_tail DESC, component_class DESC, install_date DESC
)

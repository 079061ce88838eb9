-- uses: checked_inventory
SELECT place AS record_key, fault[1] AS rule_broken, fault[2] AS bad_value
FROM checked_inventory
WHERE fault IS NOT NULL

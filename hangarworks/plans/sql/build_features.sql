-- uses: features_by_state
SELECT * EXCLUDE (is_merged) FROM features_by_state WHERE NOT is_merged

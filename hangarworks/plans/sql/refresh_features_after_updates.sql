-- uses: features_by_state, build_features
SELECT
    changes.*,
    stored.prior_event_count AS old_prior_event_count,
    CASE WHEN stored.event_id IS NULL THEN 'inserted' ELSE 'changed' END AS change_kind
FROM (
    SELECT * EXCLUDE (is_merged) FROM features_by_state WHERE is_merged
    EXCEPT
    SELECT * FROM build_features
) changes
LEFT JOIN build_features stored USING (event_id)

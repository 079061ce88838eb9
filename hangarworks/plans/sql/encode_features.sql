-- uses: build_features, labelled_events
WITH inputs AS (
    SELECT
        event_id,
        unnest([
            'component_class_' || component_class, 'base_code_' || base_code,
            'aircraft_tail_' || aircraft_tail, 'priority_code_' || priority_code, 'month_' || month,
            'component_age_hours', 'hours_since_overhaul', 'prior_event_count'
        ]) AS term,
        unnest(range(8)) < 5 AS is_level,
        unnest([
            NULL, NULL, NULL, NULL, NULL,
            component_age_hours, hours_since_overhaul, prior_event_count
        ]) AS amount
    FROM build_features
), learnt AS (
    SELECT term, avg(amount) AS center, coalesce(nullif(stddev_pop(amount), 0), 1) AS spread
    FROM inputs JOIN labelled_events USING (event_id)
    WHERE split = 'train'
    GROUP BY term
)
SELECT event_id, term, if(is_level, 1, coalesce((amount - center) / spread, 0)) AS encoded_value
FROM inputs JOIN learnt USING (term)

-- uses: features_by_state
-- Each event's eight contributions to the stored model's logit.
WITH inputs AS (
    SELECT
        is_merged,
        event_id,
        aircraft_tail,
        unnest(range(8)) AS place,
        unnest([
            'component_class_' || component_class, 'base_code_' || base_code,
            'aircraft_tail_' || aircraft_tail, 'priority_code_' || priority_code, 'month_' || month,
            'component_age_hours', 'hours_since_overhaul', 'prior_event_count'
        ]) AS feature,
        unnest([
            NULL, NULL, NULL, NULL, NULL,
            component_age_hours, hours_since_overhaul, prior_event_count
        ]) AS amount
    FROM features_by_state
)
SELECT
    is_merged,
    event_id,
    place,
    feature,
    coalesce(
        CASE
            WHEN place = 2 THEN tails.coefficient
            WHEN place < 5 THEN terms.coefficient
            ELSE terms.coefficient * (amount - center) / nullif(spread, 0)
        END,
        0
    ) AS contribution
FROM inputs
LEFT JOIN model_terms terms ON term = feature
LEFT JOIN model_tail_terms tails USING (aircraft_tail)

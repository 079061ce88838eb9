-- uses: features_by_state, logit_terms
WITH logits AS (
    SELECT
        is_merged,
        event_id,
        list_reduce(
            list_prepend(
                coalesce((SELECT coefficient FROM model_terms WHERE term = 'intercept'), 0),
                list(contribution ORDER BY place)
            ),
            lambda total, part: total + part
        ) AS logit
    FROM logit_terms
    GROUP BY is_merged, event_id
)
SELECT features_by_state.*, 1 / (1 + exp(-logit)) AS risk_score
FROM features_by_state JOIN logits USING (is_merged, event_id)

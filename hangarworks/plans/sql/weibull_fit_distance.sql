-- uses: failure_lives, class_lives
SELECT
    component_class,
    n_fit,
    max(greatest(i / n_fit - fitted, fitted - (i - 1) / n_fit)) AS ks_distance,
    sum(ln(k / s) + (k - 1) * ln(hours / s) - pow(hours / s, k)) AS log_likelihood,
    sum(-ln(mean_hours) - hours / mean_hours) AS exponential_log_likelihood
FROM (
    SELECT
        *,
        1 - exp(-pow(hours / s, k)) AS fitted,
        row_number() OVER (PARTITION BY component_class ORDER BY hours) AS i,
        avg(hours) OVER (PARTITION BY component_class) AS mean_hours
    FROM failure_lives JOIN class_lives USING (component_class)
)
GROUP BY ALL

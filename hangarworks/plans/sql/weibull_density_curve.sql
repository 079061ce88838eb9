-- uses: failure_lives, class_lives
SELECT
    component_class,
    point,
    reach * point / 199 AS hours,
    CASE WHEN point > 0 OR k >= 1 THEN k / s * pow(hours / s, k - 1) * exp(-pow(hours / s, k)) END
        AS density
FROM (
    SELECT component_class, quantile_cont(hours, 0.995) AS reach, unnest(range(200))::int AS point
    FROM failure_lives GROUP BY component_class
)
JOIN class_lives USING (component_class)

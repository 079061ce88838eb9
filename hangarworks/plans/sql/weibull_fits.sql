-- uses: failure_lives, last_events
-- Fits per class, per segment, and per class with survivors, by bisection on the lives themselves.
WITH RECURSIVE lives AS (
    SELECT ['class', component_class] AS cohort, hours, true AS failed FROM failure_lives
    UNION ALL
    SELECT ['segment', component_class, model, base_code], hours, true FROM failure_lives
    UNION ALL
    SELECT ['censored', component_class], hours, true FROM failure_lives
    UNION ALL
    SELECT ['censored', component_class], hours_since_overhaul, false
    FROM last_events WHERE event_type != 'Unscheduled' AND hours_since_overhaul > 0
), cohorts AS (
    SELECT
        cohort,
        count(*) FILTER (failed) AS n_failures,
        count(*) FILTER (NOT failed) AS n_censored,
        max(hours) AS longest,
        avg(ln(hours)) FILTER (failed) AS mean_log,
        n_failures >= 10 AND count(DISTINCT hours) FILTER (failed) > 1 AS fittable
    FROM lives GROUP BY cohort
), bisection(cohort, k, stride) AS (
    SELECT cohort, 1::double, 16::double FROM cohorts WHERE fittable
    UNION ALL
    SELECT
        cohort,
        k * exp(stride * sign(
            1 / k + mean_log
            - sum(pow(hours / longest, k) * ln(hours)) / sum(pow(hours / longest, k))
        )),
        stride / 2
    FROM bisection JOIN cohorts USING (cohort) JOIN lives USING (cohort)
    WHERE stride > 1e-15
    GROUP BY cohort, k, stride, mean_log
), solved AS (
    SELECT
        cohort,
        k AS weibull_shape,
        longest * pow(sum(pow(hours / longest, k)) / n_failures, 1 / k) AS weibull_scale,
        CASE WHEN k > 1.05 THEN 'wear-out' WHEN k > 0.95 THEN 'random-failure'
            ELSE 'infant-mortality' END AS life_pattern
    FROM bisection JOIN cohorts USING (cohort) JOIN lives USING (cohort)
    WHERE stride <= 1e-15
    GROUP BY cohort, k, longest, n_failures
)
SELECT
    cohort[1] AS kind, cohort[2] AS component_class, cohort[3] AS model, cohort[4] AS base_code,
    n_failures, n_censored, weibull_shape, weibull_scale, life_pattern
FROM cohorts LEFT JOIN solved USING (cohort)

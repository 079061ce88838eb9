-- uses: labelled_events, build_features
WITH cohorts AS (
    SELECT *, split AS cohort FROM labelled_events
    UNION ALL BY NAME
    SELECT *, 'open' AS cohort FROM build_features WHERE status = 'Open'
), cells AS (
    SELECT
        cohort,
        unnest([
            'component_class', 'base_code', 'aircraft_tail', 'priority_code', 'month',
            'component_age_hours', 'hours_since_overhaul', 'prior_event_count'
        ]) AS feature,
        unnest([component_class, base_code, aircraft_tail, priority_code, month::varchar]) AS level,
        unnest([
            NULL, NULL, NULL, NULL, NULL, component_age_hours, hours_since_overhaul,
            prior_event_count
        ]) AS number
    FROM cohorts
), counts AS (
    SELECT
        compared, feature, level, number, level IS NULL AND number IS NULL AS is_null,
        count(*) FILTER (cohort = compared) AS n, count(*) FILTER (cohort = 'train') AS n_train
    FROM cells, (VALUES ('test'), ('open')) sides(compared)
    GROUP BY ALL
), shares AS (
    SELECT
        *,
        n / nullif(sum(n) OVER alike, 0) - n_train / nullif(sum(n_train) OVER alike, 0) AS gap,
        number < min(number) FILTER (n_train > 0) OVER alike
            OR number > max(number) FILTER (n_train > 0) OVER alike AS is_outside
    FROM counts
    WINDOW alike AS (PARTITION BY compared, feature, is_null)
), steps AS (
    SELECT *, sum(gap) OVER (PARTITION BY compared, feature, is_null ORDER BY number) AS gap_so_far
    FROM shares
), figures AS (
    SELECT
        compared AS cohort,
        feature,
        sum(n)::bigint AS n_rows,
        sum(if(is_null, n, 0))::bigint AS n_null,
        sum(if(is_outside OR level IS NOT NULL AND n_train = 0, n, 0))::bigint AS n_unseen,
        coalesce(
            sum(abs(gap)) FILTER (level IS NOT NULL) / 2,
            max(abs(gap_so_far)) FILTER (number IS NOT NULL)
        ) AS distance
    FROM steps
    GROUP BY compared, feature
    HAVING sum(n) > 0 AND sum(n_train) > 0
)
SELECT * REPLACE (if(distance IS NULL, NULL, n_unseen) AS n_unseen) FROM figures

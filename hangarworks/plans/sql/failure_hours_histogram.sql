-- uses: failure_lives
WITH bins AS (
    SELECT
        component_class, count(*) AS n, min(hours) AS lo, max(hours) AS hi, (hi - lo) / 30 AS width,
        unnest(range(30))::int AS bin
    FROM failure_lives GROUP BY component_class HAVING n >= 10 AND lo < hi
)
SELECT
    component_class,
    bin,
    lo + bin * width AS lower_hours,
    lo + (bin + 1) * width AS upper_hours,
    count(*) FILTER (least(29, floor(30 * (hours - lo) / (hi - lo))) = bin) AS n_failures,
    n_failures / (n * width) AS density
FROM bins JOIN failure_lives USING (component_class)
GROUP BY component_class, bin, lo, width, n

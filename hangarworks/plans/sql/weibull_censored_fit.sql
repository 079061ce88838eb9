-- uses: weibull_fits
SELECT
    component_class, coalesce(n_failures, 0) AS n_failures, coalesce(n_censored, 0) AS n_censored,
    weibull_shape, weibull_scale
FROM component_classes
LEFT JOIN (FROM weibull_fits WHERE kind = 'censored') USING (component_class)

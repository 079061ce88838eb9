-- uses: weibull_fits
SELECT component_class, n_failures AS n_fit, weibull_shape AS k, weibull_scale AS s, life_pattern
FROM weibull_fits
WHERE kind = 'class' AND weibull_shape IS NOT NULL

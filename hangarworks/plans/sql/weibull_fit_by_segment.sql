-- uses: weibull_fits
SELECT
    component_class, model, base_code, n_failures AS n_fit, weibull_shape, weibull_scale,
    weibull_scale * pow(-ln(0.9), 1 / weibull_shape) AS b10_hours, life_pattern
FROM weibull_fits
WHERE kind = 'segment'

"""Maximum-likelihood Weibull fits for any number of groups, in two aggregations.

Let d = ln(group's maximum lifetime / lifetime), the `depth` column. The shape k is the root of

    sum(d * exp(-k d)) / sum(exp(-k d)) + 1 / k - mean of d over failures

Solving this directly on the rows would take one pass per iteration. Instead, d is binned
geometrically and each bin stores the power sums of the distances to its centre. These are the
coefficients of a Taylor series that approximates both sums for any k to about thirteen digits.
The solver runs on the bins, of which a group has at most a few hundred regardless of its size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hangarworks.operators.frames import with_sql_columns, summarize
from hangarworks.operators.lookup import join_lookup

MIN_FAILURES = 10

# Shapes above these thresholds indicate wear-out and random failure; lower ones, infant mortality.
WEAR_OUT_SHAPE = 1.05
RANDOM_FAILURE_SHAPE = 0.95

_BINS_PER_DOUBLING = 4
_SERIES_TERMS = 12
_BISECTIONS = 50


def fit_weibull(
    lifetimes_df: DataFrame,
    by: Sequence[str],
    *,
    failed: str = "true",
    copies: str = "1",
) -> DataFrame:
    """Fit a two-parameter Weibull distribution to the `hours` of each group.

    `hours` must be positive and group keys non-null. `copies` is each row's frequency weight, and
    rows where `failed` is false are right-censored. Returns `n_failures`, `n_censored`,
    `weibull_shape` and `weibull_scale`; the last two are null if there are too few failures or all
    failure times are equal. `lifetimes_df` is read twice, so it should be materialized.
    """
    lifetimes_df = lifetimes_df.selectExpr(
        *by, "hours", f"{failed} AS failed", f"{copies} AS copies"
    )
    max_hours_df = summarize(lifetimes_df, by, longest="max(hours)")
    groups_df = _bin_lifetimes(
        join_lookup(lifetimes_df, max_hours_df, by, "inner", like=lifetimes_df), by
    )
    can_fit = f"n_failures >= {MIN_FAILURES} AND failures_differ"
    shapes_df = with_sql_columns(
        groups_df, weibull_shape=f"IF({can_fit}, {_solve_shape_expr()}, NULL)"
    )
    exposure = _sum_over_bins_expr(
        "weibull_shape", _power_series_expr("weibull_shape", "weight")
    )
    return shapes_df.selectExpr(
        *by,
        "n_failures",
        "n_lives - n_failures AS n_censored",
        "weibull_shape",
        f"longest * pow(try_divide({exposure}, n_failures), 1 / weibull_shape) AS weibull_scale",
    )


def failure_pattern_expr() -> str:
    """Return a SQL expression that classifies the failure pattern from the fitted shape."""
    return f"""CASE
        WHEN weibull_shape > {WEAR_OUT_SHAPE}D THEN 'wear-out'
        WHEN weibull_shape > {RANDOM_FAILURE_SHAPE}D THEN 'random-failure'
        WHEN weibull_shape IS NOT NULL THEN 'infant-mortality'
    END"""


def cumulative_hazard_expr(hours: str) -> str:
    """Return a SQL expression for the fitted cumulative hazard, -ln(survival), at `hours`."""
    return f"pow(({hours}) / weibull_scale, weibull_shape)"


def log_density_expr(hours: str) -> str:
    """Return a SQL expression for the fitted log density at `hours`, which must be positive."""
    return f"""(ln(weibull_shape / weibull_scale)
        + (weibull_shape - 1) * ln(({hours}) / weibull_scale) - {cumulative_hazard_expr(hours)})"""


def _bin_lifetimes(lifetimes_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with per-bin Taylor coefficients for exp(-k d) and d * exp(-k d)."""
    log_ratios_df = with_sql_columns(lifetimes_df, depth="ln(longest) - ln(hours)")
    bin_exponent = f"rint(log2(depth) * {_BINS_PER_DOUBLING}) / {_BINS_PER_DOUBLING}"
    binned_df = with_sql_columns(
        log_ratios_df, centre=f"IF(depth > 0, pow(2, {bin_exponent}), 0)"
    )
    terms = [
        f"copies * pow(centre - depth, {n}) / {math.factorial(n)}"
        for n in range(_SERIES_TERMS)
    ]
    bin_stats_df = summarize(
        binned_df,
        [*by, "longest", "centre"],
        n_lives="sum(copies)",
        n_failures="sum(IF(failed, copies, 0))",
        failure_depth="sum(IF(failed, copies * depth, 0))",
        shallowest="min(IF(failed, depth, NULL))",
        deepest="max(IF(failed, depth, NULL))",
        weight=f"array({', '.join(f'sum({term})' for term in terms)})",
        weighted_depth=f"array({', '.join(f'sum({term} * depth)' for term in terms)})",
    )
    return summarize(
        bin_stats_df,
        [*by, "longest"],
        n_lives="sum(n_lives)",
        n_failures="sum(n_failures)",
        mean_depth="try_divide(sum(failure_depth), sum(n_failures))",
        failures_differ="min(shallowest) < max(deepest)",
        bins="sort_array(collect_list(struct(centre, weight, weighted_depth)))",
    )


def _solve_shape_expr() -> str:
    """Return a SQL expression that solves for the shape parameter by bisection.

    The root is always bracketed by 1 / mean_depth and (1 + ln(n_lives)) / mean_depth.
    """
    gradient = _sum_over_bins_expr(
        "trial.k",
        f"{_power_series_expr('trial.k', 'weighted_depth')}"
        f" + (1 / trial.k - mean_depth) * {_power_series_expr('trial.k', 'weight')}",
    )
    bracket_width = "(ln(n_lives) / mean_depth)"
    return f"""aggregate(
        sequence(1, {_BISECTIONS}),
        named_struct('k', 1 / mean_depth + {bracket_width} / 2, 'stride', {bracket_width} / 4),
        (trial, attempt) -> named_struct(
            'k', trial.k + signum({gradient}) * trial.stride, 'stride', trial.stride / 2),
        trial -> trial.k)"""


def _sum_over_bins_expr(shape: str, series: str) -> str:
    return f"aggregate(bins, 0D, (total, bin) -> total + exp(-{shape} * bin.centre) * ({series}))"


def _power_series_expr(shape: str, coefficients: str) -> str:
    polynomial = f"bin.{coefficients}[{_SERIES_TERMS - 1}]"
    for n in reversed(range(_SERIES_TERMS - 1)):
        polynomial = f"(bin.{coefficients}[{n}] + {shape} * {polynomial})"
    return polynomial

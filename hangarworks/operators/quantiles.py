"""Exact quantiles that, unlike Spark's `percentile`, avoid buffering a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hangarworks.operators.frames import summarize
from hangarworks.operators.ordered import with_running_totals


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str],
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the count (`n_values`) and named quantiles of each group's non-null values.

    A quantile q is interpolated linearly at the zero-based sorted position q * (n - 1). `sums`
    maps output names to additional expressions to sum over the same rows in the same pass.
    """
    sums = sums or {}
    counts_df = summarize(
        df.filter(f"{value_col} IS NOT NULL"),
        [*by, value_col],
        n="count(1)",
        **{name: f"sum({expr})" for name, expr in sums.items()},
    )
    return summarize(
        with_running_totals(counts_df, [value_col], {"n": "n"}, by),
        by,
        n_values="sum(n)",
        **{
            name: _interpolated_quantile_expr(value_col, q)
            for name, q in quantiles.items()
        },
        **{name: f"sum({name})" for name in sums},
    )


def quantiles_from_counts(
    counts_df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str],
) -> DataFrame:
    """Compute exact quantiles from materialized per-group value counts, given in column `n`."""
    non_null_df = counts_df.filter(f"{value_col} IS NOT NULL")
    ranked_df = with_running_totals(
        non_null_df, [value_col], {"n": "n"}, by, stored=True
    )
    return summarize(
        ranked_df,
        by,
        **{
            name: _interpolated_quantile_expr(value_col, q)
            for name, q in quantiles.items()
        },
    )


def _interpolated_quantile_expr(value_col: str, q: float) -> str:
    position = f"({q!r}D * (n_total - 1))"
    lower = f"min({value_col}) FILTER (WHERE n_through > floor({position}))"
    upper = f"min({value_col}) FILTER (WHERE n_through > ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

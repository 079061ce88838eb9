"""Evaluation metrics based on precision and recall, since long repairs are a rare class.

All functions take a DataFrame with `risk_score` and the label column `exceeds_48h`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hangarworks.domain import DEFAULT_CAPACITY_PCT
from hangarworks.functions.numbers import double_literal, safe_divide
from hangarworks.model.features import LABEL
from hangarworks.operators.frames import with_sql_columns, summarize
from hangarworks.operators.lineage import materialize, materialize_with_metrics
from hangarworks.operators.lookup import join_lookup
from hangarworks.operators.ordered import with_running_totals

_SCORE_BINS = 2**13

# Sum of precision times recall gain at each distinct score. Spark ML's `areaUnderPR`
# interpolates between thresholds instead, which is too optimistic when many scores are tied.
_AVERAGE_PRECISION = safe_divide(
    "sum(n_long * (n_long_through / n_through))", "sum(n_long)"
)


def evaluate(scored: DataFrame, capacity_pct: int = DEFAULT_CAPACITY_PCT) -> DataFrame:
    """Return a single row of metrics, or no rows if the input is empty.

    The operating threshold is the interpolated score quantile that leaves the planners' capacity
    (`capacity_pct` percent of rows) above it. Rows scoring at or above it are flagged.
    """
    position = f"({double_literal((100 - capacity_pct) / 100)} * (n_total - 1))"
    max_score_row = "max(struct(risk_score, n_through, n_long_through))"
    totals = summarize(
        _cumulative_counts_by_score(scored),
        n_test="sum(n)",
        n_positive="sum(n_long)",
        pr_auc=_AVERAGE_PRECISION,
        below=f"{max_score_row} FILTER (WHERE n_total - n_through <= floor({position}))",
        above=f"{max_score_row} FILTER (WHERE n_total - n_through <= ceil({position}))",
        fraction=f"max({position} - floor({position}))",
    ).filter("n_test > 0")
    return totals.selectExpr(
        "*",
        "below.risk_score + (above.risk_score - below.risk_score) * fraction AS threshold",
        "IF(below.risk_score >= threshold, below, above) AS flagged",
    ).selectExpr(
        "n_test",
        "n_positive / n_test AS base_rate",
        "pr_auc",
        "threshold AS operating_threshold",
        "flagged.n_through / n_test AS flagged_fraction",
        "flagged.n_long_through / flagged.n_through AS precision_at_threshold",
        f"{safe_divide('flagged.n_long_through', 'n_positive')} AS recall_at_threshold",
    )


def precision_recall_curve(scored: DataFrame) -> DataFrame:
    """Return precision and recall with each distinct score as the threshold, highest first."""
    return _cumulative_counts_by_score(scored).selectExpr(
        "step_through AS step",
        "risk_score AS threshold",
        "n_through AS n_flagged",
        *_precision_recall_columns(),
    )


def capacity_sweep(scored: DataFrame) -> DataFrame:
    """Return precision and recall at each integer queue capacity from 1 to 100 percent.

    Each ranked row is exploded into the capacities, if any, at which it is the last row flagged.
    """
    ranked = with_running_totals(
        scored.selectExpr("event_id", "risk_score", LABEL),
        ["-risk_score", "event_id"],
        {"n": "1", "n_long": LABEL},
    )
    capacity_ranges = with_sql_columns(
        ranked,
        least_pct="(n_through - 1) * 100 DIV n_total + 1",
        most_pct="n_through * 100 DIV n_total",
    )
    return capacity_ranges.filter("least_pct <= most_pct").selectExpr(
        "explode(sequence(int(least_pct), int(most_pct))) AS capacity_pct",
        "n_through AS n_flagged",
        "risk_score AS lowest_score",
        *_precision_recall_columns(),
    )


def evaluate_by_segment(
    scored: DataFrame, group_by: Sequence[str], capacity_pct: int = DEFAULT_CAPACITY_PCT
) -> DataFrame:
    """Return per-segment ranking metrics and the counts flagged at the fleet-wide threshold."""
    scored = materialize(scored.selectExpr(*group_by, "risk_score", LABEL))
    overall = evaluate(scored, capacity_pct).first()
    is_flagged = (
        f"risk_score >= {double_literal(overall and overall.operating_threshold)}"
    )
    return summarize(
        _cumulative_counts_by_score(scored, group_by),
        group_by,
        n_test="sum(n)",
        base_rate="sum(n_long) / sum(n)",
        mean_score="sum(risk_score * n) / sum(n)",
        pr_auc=_AVERAGE_PRECISION,
        n_flagged=f"sum(IF({is_flagged}, n, 0))",
        n_caught=f"sum(IF({is_flagged}, n_long, 0))",
    )


def average_precision(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return `n_rows`, `base_rate` and the exact average precision (`pr_auc`) for each group."""
    return summarize(
        _cumulative_counts_by_score(scored, group_by),
        group_by,
        n_rows="sum(n)",
        base_rate="sum(n_long) / sum(n)",
        pr_auc=_AVERAGE_PRECISION,
    )


def estimate_average_precision(
    scored: DataFrame, group_by: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """Approximate `average_precision` to within `tolerance`, using a histogram instead of a sort.

    The order within a bin is unknown, but the best- and worst-case orderings bound the error. The
    rare groups with scores so concentrated that the bound exceeds `tolerance` are computed exactly.
    """
    bins = summarize(
        scored,
        [*group_by, f"floor(risk_score * {_SCORE_BINS}) AS bin"],
        n="count(1)",
        n_long=f"sum({LABEL})",
        is_mixed="min(risk_score) < max(risk_score)",
    )
    window = f"OVER (PARTITION BY {', '.join(group_by)} ORDER BY bin DESC)"
    max_precision = "n_long_through / (n_through - n + n_long)"
    min_precision = "(n_long_through - n_long + 1) / (n_through - n_long + 1)"
    estimates = summarize(
        with_sql_columns(
            bins, n_through=f"sum(n) {window}", n_long_through=f"sum(n_long) {window}"
        ),
        group_by,
        n_rows="sum(n)",
        base_rate="sum(n_long) / sum(n)",
        pr_auc=_AVERAGE_PRECISION,
        error=safe_divide(
            f"sum(IF(is_mixed AND n_long > 0, n_long * ({max_precision} - {min_precision}), 0))",
            "sum(n_long)",
        ),
    )
    exceeds_tolerance = f"error > {double_literal(tolerance)}"
    estimates, metrics = materialize_with_metrics(
        estimates, n_loose=f"count_if({exceeds_tolerance})"
    )
    within_tolerance = estimates.filter(f"NOT {exceeds_tolerance}").drop("error")
    if not metrics["n_loose"]:
        return within_tolerance
    to_recompute = join_lookup(
        scored, estimates.filter(exceeds_tolerance).select(*group_by), group_by, "semi"
    )
    return within_tolerance.unionByName(average_precision(to_recompute, group_by))


def _cumulative_counts_by_score(
    scored: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows and positives per distinct score, with running totals by descending score."""
    counts = summarize(
        scored, [*group_by, "risk_score"], n="count(1)", n_long=f"sum({LABEL})"
    )
    return with_running_totals(
        counts, ["-risk_score"], {"step": "1", "n": "n", "n_long": "n_long"}, group_by
    )


def _precision_recall_columns() -> list[str]:
    return [
        "n_long_through AS n_caught",
        "n_long_through / n_through AS `precision`",
        f"{safe_divide('n_long_through', 'n_long_total')} AS recall",
    ]

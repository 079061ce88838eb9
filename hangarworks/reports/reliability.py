"""Component reliability reports: failure rates, lifetimes and repair times."""

import math

from pyspark.sql import DataFrame, SparkSession

from hangarworks.domain import COMPONENT_CLASSES, IS_FAILURE
from hangarworks.functions.dates import days_between, month_start
from hangarworks.functions.numbers import double_literal
from hangarworks.operators.frames import (
    with_sql_columns,
    create_literal_df,
    sketch,
    summarize,
)
from hangarworks.operators.lineage import materialize, materialize_with_metrics
from hangarworks.operators.ordered import with_running_totals, with_previous_value
from hangarworks.operators.quantiles import exact_quantiles, quantiles_from_counts
from hangarworks.operators.weibull import (
    MIN_FAILURES,
    cumulative_hazard_expr,
    fit_weibull,
    failure_pattern_expr,
    log_density_expr,
)
from hangarworks.reports.lookups import (
    get_completed_repairs,
    get_latest_events,
    materialize_component_histories,
    with_aircraft_model,
    with_class_metrics,
)
from hangarworks.sources.fleet import FleetSource

REPAIR_QUANTILES = {"median_hours": 0.5, "p90_hours": 0.9}

_CLASS_COLUMN = "component_class"


def class_reliability(fleet: FleetSource) -> DataFrame:
    """Return failures per component-year, repair times and a Weibull fit for each class.

    Repair times are reported as median and P90 because a few very long repairs skew the mean.
    """
    events = fleet.events(
        _CLASS_COLUMN,
        "event_type",
        "status",
        "opened_at",
        "hours_since_overhaul",
        "duration_hours",
    )
    # Count lifetimes and repair times in a single pass; later steps reuse these counts.
    observations = events.selectExpr(
        "*",
        """stack(2, false, IF(status = 'Closed', duration_hours, NULL), true, hours_since_overhaul)
            AS (is_life, hours)""",
    ).filter(f"{IS_FAILURE} OR NOT is_life")
    time_range_aggs = {"earliest": "min(opened_at)", "latest": "max(opened_at)"}
    counts, metrics = materialize_with_metrics(
        summarize(
            observations,
            [_CLASS_COLUMN, "is_life", "hours"],
            n="count(1)",
            **time_range_aggs,
        ),
        years=f"floor({days_between('min(earliest)', 'max(latest)')}) / 365.25D",
    )
    lifetime_counts = counts.filter("is_life")
    repair_counts = counts.filter("NOT is_life")
    class_summaries = (
        summarize(fleet.components(), [_CLASS_COLUMN], n_components="count(1)"),
        summarize(lifetime_counts, [_CLASS_COLUMN], n_failures="sum(n)"),
        quantiles_from_counts(
            repair_counts, "hours", REPAIR_QUANTILES, [_CLASS_COLUMN]
        ),
        _fit_weibull_from_counts(lifetime_counts.filter("hours > 0"), _CLASS_COLUMN),
    )
    report = _create_classes_df(fleet.spark)
    for summary in class_summaries:
        report = report.join(summary, _CLASS_COLUMN, "left")
    rate_expr = f"try_divide(try_divide(n_failures, n_components), {double_literal(metrics['years'])})"
    return report.fillna(0, ["n_components", "n_failures", "n_fit"]).selectExpr(
        _CLASS_COLUMN,
        "n_components",
        "n_failures",
        f"{rate_expr} AS failure_rate",
        *REPAIR_QUANTILES,
        "n_fit",
        "weibull_shape",
        "weibull_scale",
        f"{failure_pattern_expr()} AS life_pattern",
    )


def fit_class_lifetimes(events: DataFrame) -> DataFrame:
    """Fit a Weibull distribution per `component_class`, omitting classes with no fit."""
    return _fit_weibull_by_class(
        _count_lifetimes(events.filter(IS_FAILURE), _CLASS_COLUMN)
    )


def weibull_density_curve(
    fleet: FleetSource, n_points: int = 200, max_quantile: float = 0.995
) -> DataFrame:
    """Evaluate each class's fitted PDF on a uniform grid up to `max_quantile` of failure hours."""
    lifetime_counts = _count_failure_lifetimes(fleet)
    upper_bounds = quantiles_from_counts(
        lifetime_counts, "hours", {"grid_end": max_quantile}, [_CLASS_COLUMN]
    )
    points = (
        _fit_weibull_by_class(lifetime_counts)
        .join(upper_bounds, _CLASS_COLUMN)
        .selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point")
    )
    density_expr = f"""CASE
        WHEN point > 0 THEN exp({log_density_expr("hours")})
        WHEN weibull_shape > 1 THEN 0D
        WHEN weibull_shape = 1 THEN 1 / weibull_scale
    END"""
    return with_sql_columns(
        points, hours=f"grid_end * point / {n_points - 1}"
    ).selectExpr(_CLASS_COLUMN, "point", "hours", f"{density_expr} AS density")


def failure_hours_histogram(fleet: FleetSource, n_bins: int = 30) -> DataFrame:
    """Return an equal-width density histogram of failure hours per class, including empty bins."""
    lifetime_counts = _count_failure_lifetimes(fleet)
    ranges = summarize(
        lifetime_counts,
        [_CLASS_COLUMN],
        n_fit="sum(n)",
        lo="min(hours)",
        hi="max(hours)",
    ).filter(f"n_fit >= {MIN_FAILURES} AND lo < hi")
    bin_expr = (
        f"int(least({n_bins - 1}, floor(try_divide({n_bins} * (hours - lo), hi - lo))))"
    )
    bin_counts = summarize(
        with_class_metrics(lifetime_counts, ranges),
        [_CLASS_COLUMN, f"{bin_expr} AS bin"],
        found="sum(n)",
    )
    grid = ranges.selectExpr(
        "*",
        f"(hi - lo) / {n_bins} AS width",
        f"explode(sequence(0, {n_bins - 1})) AS bin",
    )
    return grid.join(bin_counts, [_CLASS_COLUMN, "bin"], "left").selectExpr(
        _CLASS_COLUMN,
        "bin",
        "lo + bin * width AS lower_hours",
        "lo + (bin + 1) * width AS upper_hours",
        "coalesce(found, 0) AS n_failures",
        "coalesce(found, 0) / (n_fit * width) AS density",
    )


def weibull_by_segment(fleet: FleetSource) -> DataFrame:
    """Return a Weibull fit and B10 life (hours until 10% fail) per class, model and base."""
    segment_cols = (_CLASS_COLUMN, "model", "base_code")
    events = fleet.events(
        _CLASS_COLUMN,
        "aircraft_tail",
        "base_code",
        "event_type",
        "hours_since_overhaul",
    )
    lifetime_counts = _count_lifetimes(
        with_aircraft_model(events.filter(IS_FAILURE), fleet), *segment_cols
    )
    return _fit_weibull_from_counts(lifetime_counts, *segment_cols).selectExpr(
        "*",
        f"weibull_scale * pow({double_literal(-math.log(0.9))}, 1 / weibull_shape) AS b10_hours",
        f"{failure_pattern_expr()} AS life_pattern",
    )


def weibull_fit_distance(fleet: FleetSource) -> DataFrame:
    """Return each fit's Kolmogorov-Smirnov distance and Weibull vs. exponential log-likelihood."""
    lifetime_counts = _count_failure_lifetimes(fleet)
    cumulative_counts = with_running_totals(
        lifetime_counts, ["hours"], {"n": "n"}, [_CLASS_COLUMN], stored=True
    )
    counts_with_fits = with_class_metrics(
        cumulative_counts, _fit_weibull_by_class(lifetime_counts)
    )
    return summarize(
        with_sql_columns(
            counts_with_fits, fitted=f"-expm1(-{cumulative_hazard_expr('hours')})"
        ),
        [_CLASS_COLUMN, "n_fit"],
        ks_distance="max(greatest(n_through / n_fit - fitted, fitted - (n_through - n) / n_fit))",
        log_likelihood=f"sum(n * {log_density_expr('hours')})",
        exponential_log_likelihood="-n_fit * (ln(sum(n * hours) / n_fit) + 1)",
    )


def weibull_with_survivors(fleet: FleetSource) -> DataFrame:
    """Fit a Weibull distribution per class, treating surviving components as right-censored.

    Fitting failures alone uses only completed lifetimes, which underestimates component life.
    """
    events = materialize_component_histories(fleet)
    lifetime_cols = (_CLASS_COLUMN, "event_type", "hours_since_overhaul")
    survivors = (
        get_latest_events(events, *lifetime_cols)
        .filter(f"NOT {IS_FAILURE}")
        .selectExpr(*lifetime_cols)
    )
    lifetimes = events.filter(IS_FAILURE).selectExpr(*lifetime_cols).union(survivors)
    lifetime_counts = _count_lifetimes(lifetimes, _CLASS_COLUMN, "event_type")
    fits = fit_weibull(lifetime_counts, [_CLASS_COLUMN], failed=IS_FAILURE, copies="n")
    report = _create_classes_df(fleet.spark).join(fits, _CLASS_COLUMN, "left")
    return report.fillna(0, ["n_failures", "n_censored"])


def repair_time_by_base(fleet: FleetSource) -> DataFrame:
    """Return exact repair-time quantiles and long-repair share per base, class and event type."""
    group_cols = ("base_code", _CLASS_COLUMN, "event_type")
    completed_repairs = get_completed_repairs(fleet, *group_cols)
    repair_stats = exact_quantiles(
        completed_repairs,
        "duration_hours",
        REPAIR_QUANTILES,
        group_cols,
        {"n_long": "exceeds_48h"},
    )
    return repair_stats.selectExpr(
        *group_cols,
        "n_values AS n_closed",
        *REPAIR_QUANTILES,
        "n_long / n_values AS share_over_48h",
    )


def estimate_monthly_repair_times(
    fleet: FleetSource, accuracy: int = 1_000
) -> DataFrame:
    """Approximate repair-time quantiles per class and month in a single aggregation.

    Uses mergeable sketches, with a relative rank error of at most 1 / `accuracy` per group.
    """
    completed_repairs = get_completed_repairs(fleet, _CLASS_COLUMN, "opened_at")
    quantile_literals = ", ".join(f"{q}D" for q in REPAIR_QUANTILES.values())
    sketches = sketch(
        completed_repairs,
        [_CLASS_COLUMN, f"{month_start('opened_at')} AS month_start"],
        n_closed="count(1)",
        found=f"percentile_approx(duration_hours, array({quantile_literals}), {accuracy})",
    )
    quantile_exprs = (
        f"found[{i}] AS {name}" for i, name in enumerate(REPAIR_QUANTILES)
    )
    return sketches.selectExpr(
        _CLASS_COLUMN, "month_start", "n_closed", *quantile_exprs
    )


def time_between_failures(fleet: FleetSource) -> DataFrame:
    """Return mean and minimum calendar days between failures for components with 2+ failures."""
    failures = fleet.events(
        "component_id", _CLASS_COLUMN, "event_type", "opened_at"
    ).filter(IS_FAILURE)
    failure_counts = summarize(
        failures, ["component_id", _CLASS_COLUMN, "opened_at"], n="count(1)"
    )
    return summarize(
        with_previous_value(
            failure_counts, "opened_at", by="component_id", time="opened_at"
        ),
        ["component_id", _CLASS_COLUMN],
        n_failures="sum(n)",
        last_failure_at="max(opened_at)",
        mean_gap_days=f"try_divide({days_between('min(opened_at)', 'max(opened_at)')}, sum(n) - 1)",
        min_gap_days=f"min(IF(n > 1, 0D, {days_between('previous_opened_at', 'opened_at')}))",
    ).filter("n_failures > 1")


def _count_failure_lifetimes(fleet: FleetSource) -> DataFrame:
    events = fleet.events(_CLASS_COLUMN, "event_type", "hours_since_overhaul")
    return _count_lifetimes(events.filter(IS_FAILURE), _CLASS_COLUMN)


def _count_lifetimes(events: DataFrame, *group_cols: str) -> DataFrame:
    """Return a checkpointed count, `n`, of each positive `hours` value per group."""
    lifetimes = events.filter("hours_since_overhaul > 0")
    return materialize(
        summarize(
            lifetimes, [*group_cols, "hours_since_overhaul AS hours"], n="count(1)"
        )
    )


def _fit_weibull_from_counts(lifetime_counts: DataFrame, *group_cols: str) -> DataFrame:
    return fit_weibull(lifetime_counts, group_cols, copies="n").selectExpr(
        *group_cols, "n_failures AS n_fit", "weibull_shape", "weibull_scale"
    )


def _fit_weibull_by_class(lifetime_counts: DataFrame) -> DataFrame:
    return _fit_weibull_from_counts(lifetime_counts, _CLASS_COLUMN).filter(
        "weibull_shape IS NOT NULL"
    )


def _create_classes_df(spark: SparkSession) -> DataFrame:
    return create_literal_df(
        spark,
        {_CLASS_COLUMN: "string"},
        ({_CLASS_COLUMN: name} for name in COMPONENT_CLASSES),
    )

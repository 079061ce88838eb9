"""Ranks, running totals and lagged values that scale to groups of any size.

A standard window processes each group in a single task. These operators range-partition large
groups into slices, apply the window within each slice, and combine only per-slice summaries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarworks.functions.text import literal
from hangarworks.operators.frames import with_sql_columns, summarize
from hangarworks.operators.lineage import materialize, materialize_with_metrics
from hangarworks.operators.lookup import is_broadcastable
from hangarworks.session import get_min_slice_rows, estimate_task_count

_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 32


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    measures: Mapping[str, str],
    by: Sequence[str] = (),
    *,
    stored: bool = False,
    like: DataFrame | None = None,
    groups: DataFrame | None = None,
    keep: str | None = None,
) -> DataFrame:
    """Add `<name>_through` and `<name>_total` for each non-null expression in `measures`.

    `<name>_through` is the running total including the current row; `<name>_total` is the group
    total. `order_by` expressions sort ascending (negate a number for descending order) and must be
    unique within a group: pre-aggregate ties, or add an ID as a tiebreaker. `df` is read up to
    three times, so it is checkpointed unless `stored` marks it as cheap to read. In that case,
    `like` can supply its source scan to plan the slice boundaries from.

    `groups` is a table with one row per value of `by`. It is inner-joined to the result using the
    window's partitioning, so the sorted rows are not shuffled again.

    `keep` is an output filter for when few rows are needed; excluded rows still count towards the
    totals. Slice offsets are then computed from the same sort, which saves a full pass.
    """
    if stored:
        like = df if like is None else like
        n_rows = like.count()
    else:
        df, metrics = materialize_with_metrics(df, n_rows="count(1)")
        like, n_rows = df, metrics["n_rows"]

    slice_plan = _plan_slices(like, n_rows, by, order_by)
    if slice_plan is None:
        summed_df = _with_window_sums(df, by, order_by, measures)
        return _join_group_columns(
            summed_df.filter(keep) if keep else summed_df, groups, by
        )

    is_sliced, slice_index = slice_plan
    # Keep _slice non-nullable, or a join's inferred null filter would repeat the binary search.
    sliced_df = with_sql_columns(
        df, _slice=f"IF({is_sliced}, coalesce({slice_index}, 0), 0)"
    )
    if keep:
        summed_df, offsets_df = _filter_with_slice_offsets(
            sliced_df, by, order_by, measures, keep, is_sliced
        )
    else:
        summed_df = _with_window_sums(sliced_df, [*by, "_slice"], order_by, measures)
        offsets_df = _compute_slice_offsets(
            with_sql_columns(df.filter(is_sliced), _slice=slice_index), by, measures
        )
        if groups is not None and not is_broadcastable(groups):
            offsets_df = materialize(offsets_df)
    adjusted_exprs = {}
    for name in measures:
        adjusted_exprs[f"{name}_through"] = (
            f"{name}_through + coalesce(_{name}_before, 0)"
        )
        adjusted_exprs[f"{name}_total"] = f"coalesce(_{name}_total, {name}_total)"
    # Safe to broadcast: at most two rows per boundary, and boundaries scale with cluster size.
    joined_df = _join_group_columns(summed_df, groups, by, offsets_df).join(
        F.broadcast(offsets_df),
        F.expr(f"{_struct_expr([*by, '_slice'])} = _place"),
        "left",
    )
    return with_sql_columns(joined_df, **adjusted_exprs).drop(
        "_slice", *offsets_df.columns
    )


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    *,
    stored: bool = False,
    like: DataFrame | None = None,
    groups: DataFrame | None = None,
    keep: str | None = None,
) -> DataFrame:
    """Add `position`, a gapless 1-based row number within each group, and `group_size`."""
    numbered_df = with_running_totals(
        df,
        order_by,
        {"row": "1"},
        by,
        stored=stored,
        like=like,
        groups=groups,
        keep=keep,
    )
    return numbered_df.withColumnsRenamed(
        {"row_through": "position", "row_total": "group_size"}
    )


def compute_percentile_ranks(df: DataFrame, value_col: str) -> DataFrame:
    """Return each distinct value with its `percentile_rank`: average rank divided by row count."""
    counts_df = with_running_totals(
        summarize(df, [value_col], n="count(1)"), [value_col], {"n": "n"}
    )
    return counts_df.selectExpr(
        value_col, "(n_through - (n - 1) / 2D) / n_total AS percentile_rank"
    )


def with_previous_value(
    df: DataFrame, value_col: str, *, by: str, time: str, then: Sequence[str] = ()
) -> DataFrame:
    """Add `previous_<value_col>` from the group's preceding row, ordered by `time` and `then`.

    Sort keys must be unique within a group, timestamps must be whole seconds and values must be
    non-null. The first window is then bounded by one day's seconds per group. The second fills in
    values across day boundaries using only the first and last row of each day.
    """
    order_by = ", ".join([time, *then])
    day = f"CAST({time} AS date)"
    day_window = f"OVER (PARTITION BY {by}, {day} ORDER BY {order_by})"
    lagged_df = with_sql_columns(
        df,
        _before=f"lag({value_col}) {day_window}",
        _after=f"lead({value_col}) {day_window}",
    )
    interior_day = f"IF(_before IS NULL OR _after IS NULL, NULL, {day})"
    cross_day_lag = (
        f"lag({value_col}) OVER (PARTITION BY {by}, {interior_day} ORDER BY {order_by})"
    )
    return lagged_df.selectExpr(
        *df.columns, f"coalesce(_before, {cross_day_lag}) AS previous_{value_col}"
    )


def _plan_slices(
    df: DataFrame, n_rows: int, by: Sequence[str], order_by: Sequence[str]
) -> tuple[str, str] | None:
    """Return SQL expressions for whether a row's group is sliced and for its slice index.

    Returns None if no slicing is needed. Boundaries are sampled and inlined in the plan as
    literals, so they are stable across task retries. They affect partitioning only, not results.
    """
    rows_per_slice = _target_slice_rows(df.sparkSession, n_rows)
    if n_rows <= rows_per_slice:
        return None
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    group_hash = f"xxhash64({', '.join(by)})" if by else "0L"
    sort_key = _struct_expr([*by, *order_by])
    sample_df = df.sample(stride / rows_per_slice, seed=0).selectExpr(
        f"{group_hash} AS grp", f"{sort_key} AS cut"
    )
    boundaries = (
        with_sql_columns(
            sample_df,
            place=f"row_number() OVER ({_window_spec(['grp'] if by else [], ['cut'])})",
        )
        .filter(f"place % {stride} = 0")
        .selectExpr("grp", "to_json(cut) AS cut")
        .collect()
    )
    if not boundaries:
        return None
    sliced_groups = ", ".join(sorted({f"{row.grp}L" for row in boundaries}))
    boundaries_json = literal(f"[{','.join(row.cut for row in boundaries)}]")
    boundary_type = sample_df.schema["cut"].dataType.simpleString()
    sorted_boundaries = (
        f"sort_array(from_json({boundaries_json}, 'array<{boundary_type}>'))"
    )
    return f"{group_hash} IN ({sliced_groups})", _count_below_expr(
        sorted_boundaries, len(boundaries), sort_key
    )


def _target_slice_rows(spark: SparkSession, n_rows: int) -> int:
    return max(
        get_min_slice_rows(spark),
        math.ceil(n_rows / (_SLICES_PER_TASK * estimate_task_count(spark))),
    )


def _count_below_expr(sorted_array: str, length: int, key: str) -> str:
    """Return a SQL expression that counts the elements less than `key` using binary search."""
    steps = ", ".join(str(2**power) for power in reversed(range(length.bit_length())))
    search_expr = f"""aggregate(array({steps}), 0, (found, stride) ->
        IF(get({sorted_array}, found + stride - 1) < sought, found + stride, found))"""
    return f"transform(array({key}), sought -> {search_expr})[0]"


def _filter_with_slice_offsets(
    sliced_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, str],
    keep: str,
    is_sliced: str,
) -> tuple[DataFrame, DataFrame]:
    """Return rows matching `keep` with their per-slice sums, and slice offsets over all rows.

    Checkpoints only the matching rows and, for sliced groups, the first row of each slice, which
    supplies the slice totals. A leading hash key lets the sort compare slices numerically.
    """
    hashed_df = with_sql_columns(
        sliced_df, _hash=f"xxhash64({', '.join([*by, '_slice'])})"
    )
    partition_keys = ["_hash", *by, "_slice"]
    is_first_row = f"{is_sliced} AND row_number() OVER ({_window_spec(partition_keys, order_by)}) = 1"
    summed_df = with_sql_columns(
        _with_window_sums(hashed_df, partition_keys, order_by, measures),
        _leads=is_first_row,
    )
    filtered_df = materialize(summed_df.filter(f"_leads OR ({keep})").drop("_hash"))
    total_cols = {name: f"{name}_total" for name in measures}
    return filtered_df.filter(keep).drop("_leads"), _compute_slice_offsets(
        filtered_df.filter("_leads"), by, total_cols
    )


def _compute_slice_offsets(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute each slice's offset (the sum of its group's preceding slices) and group total."""
    sum_exprs = {name: f"sum({expr})" for name, expr in measures.items()}
    slices_df = summarize(df, [*by, "_slice"], **sum_exprs)
    return _with_window_sums(
        slices_df, by, ["_slice"], {name: name for name in measures}
    ).selectExpr(
        f"{_struct_expr([*by, '_slice'])} AS _place",
        *(f"{name}_through - {name} AS _{name}_before" for name in measures),
        *(f"{name}_total AS _{name}_total" for name in measures),
    )


def _join_group_columns(
    df: DataFrame,
    groups: DataFrame | None,
    by: Sequence[str],
    offsets_df: DataFrame | None = None,
) -> DataFrame:
    """Join `groups` on the window partition keys, replicating its rows per slice if needed."""
    if groups is None:
        return df
    if is_broadcastable(groups):
        return df.join(F.broadcast(groups), list(by))
    if offsets_df is None:
        return df.join(groups.hint("merge"), list(by))
    slices_df = offsets_df.select("_place.*").toDF(*by, "_slice")
    replicated_df = groups.join(F.broadcast(slices_df), list(by), "left")
    return df.join(
        with_sql_columns(replicated_df, _slice="coalesce(_slice, 0)").hint("merge"),
        [*by, "_slice"],
    )


def _with_window_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, str],
) -> DataFrame:
    window_prefix = f"{_window_spec(by, order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    sum_exprs = {}
    for name, expr in measures.items():
        sum_exprs[f"{name}_through"] = f"sum({expr}) OVER ({window_prefix} CURRENT ROW)"
        sum_exprs[f"{name}_total"] = (
            f"sum({expr}) OVER ({window_prefix} UNBOUNDED FOLLOWING)"
        )
    return with_sql_columns(df, **sum_exprs)


def _window_spec(by: Sequence[str], order_by: Sequence[str]) -> str:
    """Build a SQL window specification.

    `by` is empty only for inputs known to be small: one slice, the sample, or the slice totals.
    These get a partition key that is always 0 to suppress Spark's unpartitioned window warning.
    """
    partition_keys = by or [f"pmod(hash({order_by[0]}), 1)"]
    return f"PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(order_by)}"


def _struct_expr(expressions: Sequence[str]) -> str:
    fields = (f"'field_{i}', {expr}" for i, expr in enumerate(expressions))
    return f"named_struct({', '.join(fields)})"

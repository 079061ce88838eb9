"""Feature encoding fitted on the training set: categorical levels, scaling and class weights."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarworks.functions.numbers import double_literal
from hangarworks.functions.text import is_in
from hangarworks.model.features import (
    CODED_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    TAIL,
    level_term,
)
from hangarworks.operators.frames import summarize
from hangarworks.operators.lookup import join_lookup
from hangarworks.session import get_min_slice_rows

# Spark ML caches each training partition as one block, which must fit in a task's memory.
_MAX_PART_ROWS = 1_000_000

# A tail number is a hot key if this many tails of its size would exceed an average partition.
_HOT_TAILS_PER_PARTITION = 16


@dataclass(frozen=True)
class Encoding:
    """Training set statistics. Their size depends on the code lists, not on the row count.

    `levels` holds the value counts of each coded feature. `scaling` holds the mean and population
    standard deviation of each numeric feature. A standard deviation of 0 is replaced with 1,
    and both are None if the feature is always null or so large that its squares overflow.
    """

    n_rows: int
    n_positive: int
    levels: dict[str, dict[str, int]]
    scaling: dict[str, tuple[float | None, float | None]]

    @property
    def has_both_labels(self) -> bool:
        """Whether the training set contains both classes."""
        return 0 < self.n_positive < self.n_rows

    @property
    def class_weights(self) -> tuple[float, float]:
        """Balanced weights for labels 0 and 1, giving both classes the same total weight."""
        n_negative = self.n_rows - self.n_positive
        return self.n_rows / (2 * n_negative), self.n_rows / (2 * self.n_positive)

    def class_weight(self) -> str:
        """Return the SQL expression for a row's class weight."""
        negative, positive = map(double_literal, self.class_weights)
        return f"IF({LABEL} = 1, {positive}, {negative})"

    def scaled(self, feature: str) -> str:
        """Return the SQL expression for a standardized numeric feature, with nulls mean-imputed."""
        mean, stddev = map(double_literal, self.scaling[feature])
        return f"coalesce(({feature} - {mean}) / {stddev}, 0D)"


def learn_encoding(train: DataFrame) -> Encoding:
    """Compute categorical levels and scaling statistics in one pass over the training set."""
    features = train.selectExpr(
        *(f"string({name}) AS {name}" for name in CODED_FEATURES),
        *NUMERIC_FEATURES,
        LABEL,
    )
    groups = (
        features.groupingSets(
            [*([name] for name in CODED_FEATURES), []], *CODED_FEATURES
        )
        .agg(
            F.expr("count(1) AS n_rows"),
            F.expr(f"count_if({LABEL} = 1) AS n_positive"),
            *(
                F.expr(f"array(avg({x}), stddev_pop({x})) AS {x}")
                for x in NUMERIC_FEATURES
            ),
        )
        .collect()
    )
    levels = {
        name: dict(
            sorted((row[name], row.n_rows) for row in groups if row[name] is not None)
        )
        for name in CODED_FEATURES
    }
    if not groups:
        return Encoding(0, 0, levels, dict.fromkeys(NUMERIC_FEATURES, (None, None)))
    total = next(
        row for row in groups if all(row[name] is None for name in CODED_FEATURES)
    )
    scaling = {name: _safe_scaling(*total[name]) for name in NUMERIC_FEATURES}
    return Encoding(total.n_rows, total.n_positive, levels, scaling)


def repartition_evenly(train: DataFrame, encoding: Encoding) -> DataFrame:
    """Repartition the training set into balanced, sorted partitions for iterative fitting.

    One shuffle up front avoids straggler tasks in every iteration and makes the fit deterministic.
    """
    n_partitions = _partition_count(train.sparkSession, encoding.n_rows)
    return train.repartition(n_partitions, "event_id").sortWithinPartitions("event_id")


def repartition_by_tail(train: DataFrame, encoding: Encoding) -> DataFrame:
    """Like `repartition_evenly`, but co-locate each tail's rows so only one task emits its sums.

    The few hot tails are still spread across all partitions to avoid skew.
    """
    n_partitions = _partition_count(train.sparkSession, encoding.n_rows)
    if n_partitions == 1:
        return repartition_evenly(train, encoding)
    hot_threshold = encoding.n_rows // (n_partitions * _HOT_TAILS_PER_PARTITION)
    hot_tails = summarize(train, [TAIL], is_busy=f"count(1) > {hot_threshold}").filter(
        "is_busy"
    )
    return (
        train.join(F.broadcast(hot_tails), TAIL, "left")
        .repartition(n_partitions, F.expr(f"IF(is_busy, event_id, {TAIL})"))
        .sortWithinPartitions(TAIL, "event_id")
        .select(*train.columns)
    )


def encode_terms(features: DataFrame, train: DataFrame) -> DataFrame:
    """Encode the linear model's features in long format: `event_id`, `term` and `encoded_value`.

    Levels not seen in `train` produce no term. The result is empty if `train` is empty.
    """
    encoding = learn_encoding(train)
    seen = {
        name: is_in(f"string({name})", encoding.levels[name]) for name in CODED_FEATURES
    }
    seen[TAIL] = "tail_seen"
    terms = [
        (f"IF({is_seen}, {level_term(name)}, NULL)", "1D")
        for name, is_seen in seen.items()
    ]
    terms += [(f"'{name}'", encoding.scaled(name)) for name in NUMERIC_FEATURES]
    structs = (
        f"named_struct('term', {term}, 'encoded_value', {value})"
        for term, value in terms
    )
    seen_tails = train.selectExpr(TAIL, "true AS tail_seen").distinct()
    return (
        join_lookup(features, seen_tails, TAIL, like=train)
        .selectExpr("event_id", f"inline(array({', '.join(structs)}))")
        .filter("term IS NOT NULL" if encoding.n_rows else "false")
    )


def _partition_count(spark: SparkSession, n_rows: int) -> int:
    """Use at most one partition per core unless size requires more; each adds a task per pass."""
    n_cores = spark.sparkContext.defaultParallelism
    partitions_per_core = math.ceil(n_rows / (n_cores * _MAX_PART_ROWS))
    return min(
        n_cores * partitions_per_core, math.ceil(n_rows / get_min_slice_rows(spark))
    )


def _safe_scaling(mean: float | None, stddev: float | None) -> tuple:
    if stddev is None or not math.isfinite(mean + stddev):
        return None, None
    return mean, stddev or 1.0

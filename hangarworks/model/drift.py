"""Feature drift metrics relative to the training set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarworks.domain import IS_OPEN
from hangarworks.model.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from hangarworks.model.split import split_by_time
from hangarworks.operators.frames import summarize
from hangarworks.operators.lineage import materialize
from hangarworks.operators.ordered import with_running_totals

_COMPARISON_KEYS = ["cohort", "feature"]


def feature_drift(features: DataFrame) -> DataFrame:
    """Compare each feature's distribution in the test and open cohorts with the training set.

    `distance` is the exact total variation distance for categorical features and the exact
    Kolmogorov-Smirnov distance for numeric ones. `n_unseen` counts rows with unseen levels or
    values outside the training range. Nulls are counted separately, and both metrics are null
    if either side contains only nulls.
    """
    features = materialize(features)
    split = split_by_time(features)
    feature_columns = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
    cohorts = (
        split.train.selectExpr("'train' AS cohort", *feature_columns)
        .union(split.test.selectExpr("'test'", *feature_columns))
        .union(features.filter(IS_OPEN).selectExpr("'open'", *feature_columns))
    )
    counts = materialize(_value_counts(cohorts))
    totals = summarize(
        counts,
        _COMPARISON_KEYS,
        n_rows="sum(n)",
        n_null="sum(IF(is_null, n, 0))",
        n_train_rows="sum(n_train)",
        n_train_null="sum(IF(is_null, n_train, 0))",
    ).filter("n_rows > 0 AND n_train_rows > 0")
    distances = _categorical_distances(counts, totals).unionByName(
        _numeric_distances(counts)
    )
    return totals.join(
        distances.filter("distance IS NOT NULL"), _COMPARISON_KEYS, "left"
    ).select(*_COMPARISON_KEYS, "n_rows", "n_null", "n_unseen", "distance")


def _value_counts(cohorts: DataFrame) -> DataFrame:
    """Count each feature value (`level` or `number`) per cohort (`n`) and in training (`n_train`)."""
    stack_args = [
        f"'{name}', string({name}), double(NULL)" for name in CATEGORICAL_FEATURES
    ]
    stack_args += [
        f"'{name}', string(NULL), double({name})" for name in NUMERIC_FEATURES
    ]
    unpivoted = cohorts.selectExpr(
        "cohort",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, level, number)",
    )
    count_exprs = {
        f"n_{name}": f"count_if(cohort = '{name}')"
        for name in ("train", "test", "open")
    }
    return summarize(
        unpivoted, ["feature", "level", "number"], **count_exprs
    ).selectExpr(
        "* EXCEPT (n_test, n_open)",
        "level IS NULL AND number IS NULL AS is_null",
        "stack(2, 'test', n_test, 'open', n_open) AS (cohort, n)",
    )


def _categorical_distances(counts: DataFrame, totals: DataFrame) -> DataFrame:
    freq_diff = "try_divide(n, n_rows - n_null) - try_divide(n_train, n_train_rows - n_train_null)"
    # Safe to broadcast: `totals` has one row per cohort and feature, 16 at most.
    return summarize(
        counts.filter("level IS NOT NULL").join(F.broadcast(totals), _COMPARISON_KEYS),
        _COMPARISON_KEYS,
        n_unseen="sum(IF(n_train = 0, n, 0))",
        distance=f"sum(abs({freq_diff})) / 2",
    )


def _numeric_distances(counts: DataFrame) -> DataFrame:
    numeric_counts = counts.filter("number IS NOT NULL")
    sum_exprs = {"n": "n", "train": "n_train"}
    cdf_diff = "try_divide(n_through, n_total) - try_divide(train_through, train_total)"
    return summarize(
        with_running_totals(
            numeric_counts, ["number"], sum_exprs, _COMPARISON_KEYS, stored=True
        ),
        _COMPARISON_KEYS,
        n_unseen="sum(IF(train_through = 0 OR train_through - n_train = train_total, n, 0))",
        distance=f"max(abs({cdf_diff}))",
    )

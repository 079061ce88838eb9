"""Class-balanced Spark ML gradient-boosted trees, using the logistic model's eight features.

Tail numbers have unbounded cardinality, so they are target-encoded: each tail is replaced by its
long-repair rate in the training set, smoothed towards the fleet-wide rate when it has few rows.
"""

import json
from dataclasses import asdict, dataclass
from typing import ClassVar, Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarworks.functions.drivers import MAX_DRIVERS
from hangarworks.functions.numbers import double_literal
from hangarworks.functions.text import string_literals
from hangarworks.model.encoding import Encoding, repartition_evenly
from hangarworks.model.features import CODED_FEATURES, LABEL, NUMERIC_FEATURES, TAIL
from hangarworks.model.tree_growth import SUPPORTED_PARAMS, fit_in_blocks
from hangarworks.operators.frames import with_sql_columns, summarize
from hangarworks.operators.lineage import materialize
from hangarworks.operators.lookup import join_lookup
from hangarworks.session import get_min_slice_rows
from hangarworks.sources import files

# Each level of each tree costs one pass over the training set.
DEFAULT_TREES = 100
TREE_SETTINGS = {
    "maxIter": DEFAULT_TREES,
    "maxDepth": 3,
    "minInstancesPerNode": 20,
    "stepSize": 0.1,
    "seed": 42,
}

_INPUTS = (*CODED_FEATURES, TAIL, *NUMERIC_FEATURES)
_INPUT_COLUMNS = [f"input_{name}" for name in _INPUTS]
_TAIL_PRIOR_ROWS = 50
_TAIL_FOLDS = 5


@dataclass(frozen=True)
class BoostedModel:
    """A fitted GBT model with its feature encoding and per-aircraft target-encoding table."""

    name: ClassVar[str] = "gradient_boosting"

    trees: GBTClassificationModel
    encoding: Encoding
    tail_shares: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        return cls(
            GBTClassificationModel.load(f"{path}/trees"),
            Encoding(**json.loads(files.read_text(spark, f"{path}/encoding.json"))),
            spark.read.parquet(f"{path}/tail_shares.parquet"),
        )

    def save(self, path: str) -> None:
        """Save all artifacts needed for scoring to a new directory."""
        spark = self.tail_shares.sparkSession
        self.trees.save(f"{path}/trees")
        self.tail_shares.write.parquet(f"{path}/tail_shares.parquet")
        files.publish_text(
            spark, f"{path}/encoding.json", json.dumps(asdict(self.encoding))
        )

    def score(self, features: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add `risk_score` and `drivers`. Drivers are global, so they are the same for every event.

        If `features` is not materialized, pass a cheap scan of its tail numbers as `like`.
        """
        df = join_lookup(
            features, self.tail_shares, TAIL, like=features if like is None else like
        )
        df = _assemble_inputs(_with_inputs(df, self.encoding))
        drivers = ", ".join(
            f"named_struct('feature', '{name}', 'contribution', {double_literal(importance)})"
            for name, importance in self.global_drivers()
        )
        return self.trees.transform(df).select(
            *features.columns,
            vector_to_array("probability")[1].alias("risk_score"),
            F.expr(f"array({drivers}) AS drivers"),
        )

    def global_drivers(self) -> list[tuple[str, float]]:
        """Return the top features and their importances, as fractions of the total gain."""
        importances = zip(
            _INPUTS, self.trees.featureImportances.toArray().tolist(), strict=True
        )
        ranked = sorted(importances, key=lambda entry: (-entry[1], entry[0]))
        return [
            (name, round(importance, 4)) for name, importance in ranked[:MAX_DRIVERS]
        ]


def fit_boosted(train: DataFrame, encoding: Encoding, **tree_params) -> BoostedModel:
    """Fit a GBT model on data containing both classes, passing `tree_params` to `GBTClassifier`.

    Tail numbers use out-of-fold target encoding during training. Otherwise each row's label would
    leak into its features and the trees would overfit to tails. Large training sets are packed
    into blocks instead of vectors, which produces the same trees faster.
    """
    with_folds = with_sql_columns(
        train, fold=f"pmod(xxhash64(event_id), {_TAIL_FOLDS})"
    )
    counts = materialize(
        summarize(with_folds, [TAIL, "fold"], n="count(1)", n_long=f"sum({LABEL})")
    )
    out_of_fold_sum = f"sum({{0}}) OVER (PARTITION BY {TAIL}) - {{0}}".format
    out_of_fold_rate = _smoothed_target_rate(
        out_of_fold_sum("n_long"), out_of_fold_sum("n"), encoding
    )
    fold_rates = counts.selectExpr(TAIL, "fold", f"{out_of_fold_rate} AS tail_share")
    df = repartition_evenly(
        join_lookup(with_folds, fold_rates, [TAIL, "fold"], like=with_folds), encoding
    )
    weight = f"{encoding.class_weight()} AS weight"
    df = _with_inputs(df, encoding).selectExpr(*_INPUT_COLUMNS, LABEL, weight)
    bin_params = {
        "maxBins": max(32, *(len(levels) + 1 for levels in encoding.levels.values()))
    }
    params = TREE_SETTINGS | bin_params | tree_params
    estimator = GBTClassifier(
        featuresCol="inputs", labelCol=LABEL, weightCol="weight", **params
    )
    all_folds_rate = _smoothed_target_rate("sum(n_long)", "sum(n)", encoding)
    tail_shares = summarize(counts, [TAIL], tail_share=all_folds_rate)
    spark = train.sparkSession
    is_large = (
        encoding.n_rows
        > get_min_slice_rows(spark) * spark.sparkContext.defaultParallelism
    )
    if is_large and params.keys() <= SUPPORTED_PARAMS:
        trees = fit_in_blocks(estimator, materialize(df), _INPUT_COLUMNS, encoding)
    else:
        trees = estimator.fit(materialize(_assemble_inputs(df).drop(*_INPUT_COLUMNS)))
    return BoostedModel(trees, encoding, tail_shares)


def _smoothed_target_rate(n_positive: str, n_rows: str, encoding: Encoding) -> str:
    prior = double_literal(_TAIL_PRIOR_ROWS * encoding.n_positive / encoding.n_rows)
    return f"({n_positive} + {prior}) / ({n_rows} + {_TAIL_PRIOR_ROWS})"


def _with_inputs(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Add input columns. Unseen codes map to 0; unseen tails and null ages are mean-imputed."""
    columns = [
        F.expr(
            f"coalesce(tail_share, {_smoothed_target_rate('0', '0', encoding)}) AS input_{TAIL}"
        )
    ]
    columns += [
        F.expr(f"{encoding.scaled(name)} AS input_{name}") for name in NUMERIC_FEATURES
    ]
    for name, levels in encoding.levels.items():
        index = F.expr(
            f"double(array_position(array({string_literals(levels)}), string({name})))"
        )
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(levels) + 1}}
        columns.append(index.alias(f"input_{name}", metadata=metadata))
    return df.select("*", *columns)


def _assemble_inputs(df: DataFrame) -> DataFrame:
    """Assemble the input columns into the `inputs` feature vector."""
    return VectorAssembler(inputCols=_INPUT_COLUMNS, outputCol="inputs").transform(df)

"""Fit both candidate models on the same data, evaluate them on later events and save the best."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from hangarworks.domain import DEFAULT_CAPACITY_PCT, LONG_REPAIR_HOURS
from hangarworks.functions.dates import utc_now
from hangarworks.model.boosted import DEFAULT_TREES, BoostedModel, fit_boosted
from hangarworks.model.encoding import Encoding, learn_encoding
from hangarworks.model.evaluation import evaluate
from hangarworks.model.features import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    build_features,
)
from hangarworks.model.linear import LinearModel
from hangarworks.model.logistic import fit_logistic
from hangarworks.model.split import TimeSplit, split_by_time
from hangarworks.model.store import ModelFolder, RiskModel
from hangarworks.operators.frames import create_literal_df
from hangarworks.session import run_concurrently
from hangarworks.sources.warehouse import Warehouse

type Fit = Callable[[DataFrame, Encoding], RiskModel]

# Ties go to the first candidate, the linear model, because its scores are explainable per event.
CANDIDATE_MODELS: Mapping[str, Fit] = {
    LinearModel.name: fit_logistic,
    BoostedModel.name: fit_boosted,
}

_COMPARISON_COLUMNS = {
    "model_name": "string",
    "n_train": "bigint",
    "n_test": "bigint",
    "base_rate": "double",
    "pr_auc": "double",
    "operating_threshold": "double",
    "flagged_fraction": "double",
    "precision_at_threshold": "double",
    "recall_at_threshold": "double",
    "selected": "boolean",
}


def train_risk_model(
    warehouse: Warehouse,
    models: ModelFolder,
    capacity_pct: int = DEFAULT_CAPACITY_PCT,
    n_trees: int = DEFAULT_TREES,
) -> DataFrame:
    """Train the candidates on warehouse data and save the best as the current model.

    Returns one row of held-out metrics per candidate. If the training set lacks either class or
    the test set is empty, returns no rows and leaves the model store unchanged.
    """
    candidates = {
        **CANDIDATE_MODELS,
        BoostedModel.name: partial(fit_boosted, maxIter=n_trees),
    }
    return select_model(
        split_by_time(build_features(warehouse)), models, candidates, capacity_pct
    )


def select_model(
    split: TimeSplit,
    models: ModelFolder,
    candidates: Mapping[str, Fit],
    capacity_pct: int = DEFAULT_CAPACITY_PCT,
) -> DataFrame:
    """Save the candidate with the highest held-out average precision and return metrics for all."""
    spark = models.spark
    encoding, split_stats = run_concurrently(
        spark, partial(learn_encoding, split.train), split.sides
    )
    if not encoding.has_both_labels or "test" not in split_stats:
        return create_literal_df(spark, _COMPARISON_COLUMNS)

    def fit_and_evaluate(fit: Fit) -> tuple[RiskModel, dict]:
        model = fit(split.train, encoding)
        return model, evaluate(model.score(split.test), capacity_pct).first().asDict()

    results = run_concurrently(
        spark, *(partial(fit_and_evaluate, fit) for fit in candidates.values())
    )
    fitted_models = {
        name: model for name, (model, _) in zip(candidates, results, strict=True)
    }
    metrics = {
        name: model_metrics
        for name, (_, model_metrics) in zip(candidates, results, strict=True)
    }
    best_name = max(metrics, key=lambda name: metrics[name]["pr_auc"])
    metadata = build_training_metadata(encoding) | {
        "n_test": split_stats["test"].n_rows,
        "data_window": {
            "train_start": split_stats["train"].first_opened_at,
            "train_end": split_stats["train"].last_opened_at,
            "test_start": split.cutoff,
            "test_end": split_stats["test"].last_opened_at,
        },
        "capacity_pct": capacity_pct,
        "metrics": metrics,
    }
    models.save(fitted_models[best_name], metadata)
    rows = (
        {
            "model_name": name,
            "n_train": encoding.n_rows,
            "selected": name == best_name,
            **model_metrics,
        }
        for name, model_metrics in metrics.items()
    )
    return create_literal_df(spark, _COMPARISON_COLUMNS, rows)


def build_training_metadata(encoding: Encoding) -> dict:
    """Build the metadata common to all saved models, with or without model selection."""
    return {
        "trained_at": f"{utc_now().isoformat()}Z",
        "target": f"{LABEL}: more than {LONG_REPAIR_HOURS} hours from opening to closing",
        "features": {"categorical": CATEGORICAL_FEATURES, "numeric": NUMERIC_FEATURES},
        "n_train": encoding.n_rows,
    }

"""A positive-unlabelled (PU) text quality classifier that uses trusted texts as positives.

Training minimises the non-negative risk of Kiryo et al. (2017). That risk needs the class prior
(the fraction of good texts in the corpus), found by best-bin estimation (Garg et al., 2021).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarworks.llm.batches import (
    binary_rows,
    matrix_to_list_array,
    mix64,
    iter_slices,
    text_bytes,
)
from hangarworks.llm.tables import materialize
from hangarworks.llm.text_features import N_FEATURES, N_STATISTICS, text_features

# Floor on the standard deviation, so that low-variance statistics are not over-scaled.
_MIN_STD = 0.1
# Training stops when a step's predicted risk reduction falls below this.
_TOLERANCE = 1e-6

# Sums a function of (feature rows, fold of each row) over all unlabelled documents.
_Aggregator = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over `text_features`, with the class prior used to fit it."""

    weights: np.ndarray
    intercept: float
    prior: float

    def score(self, text: Column | str) -> Column:
        """Score text from 0 to 1, where higher is more likely good. Null is scored as empty text.

        The score depends only on the full text and requires no shuffle.
        """

        @F.arrow_udf("double")
        def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for features in _feature_batches(batches):
                yield pa.array(
                    _sigmoid((features * self.weights).sum(axis=1) + self.intercept)
                )

        return score_udf(text)


def fit_quality_model(
    documents: DataFrame,
    trusted_ids: DataFrame,
    *,
    sample_size: int = 10_000,
    prior: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a quality classifier, using the documents listed in `trusted_ids` as positives.

    Every document is used as an unlabelled example: features are materialized once, and each step
    aggregates over that table. Up to `sample_size` trusted documents are sampled by id hash as
    positives; only their features are collected to the driver. `prior` overrides the estimated
    class prior.

    Null ids and ids without a document are ignored, null texts are treated as empty, and duplicate
    rows count once. Other columns are ignored. With fewer than two trusted documents (e.g. empty
    input), no classifier can be fitted and every text scores 1.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    feature_table = _build_feature_table(texts.filter("id IS NOT NULL"))
    positives = _collect_trusted_features(
        feature_table, trusted_ids.select(F.col(id_column).alias("id")), sample_size
    )
    if len(positives) < 2:
        return QualityModel(np.zeros(N_FEATURES), np.inf, 1.0)
    return _fit(positives, _make_aggregator(feature_table), prior)


def fit_features(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float | None
) -> QualityModel:
    """Fit the model on in-memory feature rows."""
    rows = unlabelled.astype(float)
    # Assign folds by hash: round-robin could put all periodically recurring texts in one fold.
    folds = (mix64(np.arange(len(rows))) % 2).astype(int)
    return _fit(positives, lambda batch_fn: batch_fn(rows, folds), prior)


def _build_feature_table(texts: DataFrame) -> DataFrame:
    """Materialize one row per `id`, with its packed `features` and its fold (`half`)."""

    @F.arrow_udf("binary")
    def features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(binary_rows, _feature_batches(batches))

    with_features = texts.select("id", features_udf("text").alias("features"))
    deduplicated = with_features.groupBy("id").agg(F.max("features").alias("features"))
    return materialize(
        deduplicated.withColumn("half", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)))
    )


def _feature_batches(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    for texts in batches:
        for row_slice in iter_slices(texts):
            yield text_features(texts[row_slice])


def _unpack_features(features: pa.Array) -> np.ndarray:
    return (
        text_bytes(features)[0].view(np.float32).reshape(-1, N_FEATURES).astype(float)
    )


def _collect_trusted_features(
    feature_table: DataFrame, trusted_ids: DataFrame, sample_size: int
) -> np.ndarray:
    """Collect the features of up to `sample_size` trusted documents, ordered by id."""
    positive_ids = feature_table.select("id").join(trusted_ids, "id", "semi")
    sampled_ids = positive_ids.orderBy(F.xxhash64("id", F.lit(0))).limit(sample_size)
    rows = feature_table.join(F.broadcast(sampled_ids), "id").toArrow().sort_by("id")
    return _unpack_features(rows["features"].combine_chunks())


def _make_aggregator(feature_table: DataFrame) -> _Aggregator:
    """Build an aggregator that reads the table batch by batch, with one partial sum per core."""
    n_cores = feature_table.sparkSession.sparkContext.defaultParallelism
    coalesced = feature_table.select("features", "half").coalesce(n_cores)

    def aggregate(
        batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        shape = batch_fn(np.empty((0, N_FEATURES)), np.empty(0, int)).shape

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for batch in batches:
                sums += batch_fn(
                    _unpack_features(batch["features"]), batch["half"].to_numpy()
                )
            yield pa.record_batch([matrix_to_list_array(sums.reshape(1, -1))], ["sums"])

        partial_sums = coalesced.mapInArrow(
            sum_partition, "sums array<double>"
        ).toArrow()["sums"]
        return (
            partial_sums.combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, *shape)
            .sum(axis=0)
        )

    return aggregate


def _fit(
    positives: np.ndarray, aggregate: _Aggregator, prior: float | None
) -> QualityModel:
    counts, sums, sum_squares = aggregate(
        lambda rows, _: np.stack([(rows**n).sum(0) for n in range(3)])
    )
    mean = sums / counts
    std = np.sqrt(np.maximum(sum_squares / counts - mean**2, _MIN_STD**2))
    std[N_STATISTICS:] = 1

    def scale_features(rows: np.ndarray) -> np.ndarray:
        return np.column_stack([(rows - mean) / std, np.ones(len(rows))])

    def aggregate_scaled(
        batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        return aggregate(lambda rows, folds: batch_fn(scale_features(rows), folds))

    positives = scale_features(positives)
    if prior is None:
        prior = estimate_prior(positives, aggregate_scaled)
    # Warm-start with the convex loss, then use the bounded loss to tolerate mislabelled positives.
    weights = np.zeros(N_FEATURES + 1)
    for loss_fn in (_logistic_loss, _sigmoid_loss):
        risk_fn = _non_negative_risk(
            positives, aggregate_scaled, counts[0], prior, loss_fn
        )
        weights = _minimise(risk_fn, weights, len(positives))
    coefficients = weights[:-1] / std
    return QualityModel(coefficients, float(weights[-1] - coefficients @ mean), prior)


def estimate_prior(positives: np.ndarray, aggregate: _Aggregator) -> float:
    """Estimate the class prior: the fraction of positives among the unlabelled texts.

    Each of the two folds is scored by a model fitted on the other. The first-stage models only
    separate trusted from unlabelled texts. They rank some negatives among the positives, so their
    estimate is rough. The second-stage models use it to separate positives from negatives, which
    gives a cleaner ranking and the final estimate.
    """
    fold_sizes = aggregate(lambda _, folds: np.bincount(folds, minlength=2))
    fold_data = [
        (
            positives[fold::2],
            _restrict_to_fold(aggregate, fold),
            max(fold_sizes[fold], 1),
        )
        for fold in (0, 1)
    ]
    fold_weights = np.zeros((2, N_FEATURES + 1))
    for fold, (fold_positives, aggregate_fold, size) in enumerate(fold_data):
        fold_weights[fold] = _minimise(
            _balanced_logistic_risk(fold_positives, aggregate_fold, size),
            fold_weights[fold],
            len(fold_positives),
        )
    initial_prior = _estimate_best_bin_prior(positives, aggregate, fold_weights)
    for fold, (fold_positives, aggregate_fold, size) in enumerate(fold_data):
        risk_fn = _non_negative_risk(
            fold_positives, aggregate_fold, size, initial_prior, _logistic_loss
        )
        fold_weights[fold] = _minimise(risk_fn, fold_weights[fold], len(fold_positives))
    return _estimate_best_bin_prior(positives, aggregate, fold_weights)


def _restrict_to_fold(aggregate: _Aggregator, fold: int) -> _Aggregator:
    def aggregate_fold(
        batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        return aggregate(
            lambda rows, folds: batch_fn(rows[folds == fold], folds[folds == fold])
        )

    return aggregate_fold


def _estimate_best_bin_prior(
    positives: np.ndarray, aggregate: _Aggregator, fold_weights: np.ndarray
) -> float:
    """Estimate the prior by scoring each fold with the other fold's weights.

    The top bin contains only positives, so its unlabelled fraction divided by its trusted fraction
    is the prior. The threshold with the lowest upper confidence bound is used. One standard error
    is subtracted, since an overestimate lets bad texts pass but a slight underestimate is harmless.
    """

    def score_out_of_fold(rows: np.ndarray, folds: np.ndarray) -> np.ndarray:
        return (rows * fold_weights[1 - folds]).sum(axis=1)

    thresholds = np.sort(score_out_of_fold(positives, np.arange(len(positives)) % 2))

    def compute_histogram(rows: np.ndarray, folds: np.ndarray) -> np.ndarray:
        bin_indices = np.searchsorted(
            thresholds, score_out_of_fold(rows, folds), "right"
        )
        return np.bincount(bin_indices, minlength=len(thresholds) + 1)

    counts = aggregate(compute_histogram)
    trusted_fraction = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_fraction = 1 - np.cumsum(counts)[:-1] / counts.sum()
    std_error = 0.5 * np.sqrt(1 / len(thresholds) + 1 / counts.sum())
    best_bin = np.argmin((unlabelled_fraction + 4 * std_error) / trusted_fraction)
    return float(
        np.clip(
            unlabelled_fraction[best_bin]
            / trusted_fraction[best_bin]
            * (1 - std_error),
            0.01,
            0.99,
        )
    )


def _non_negative_risk(
    positives: np.ndarray,
    aggregate: _Aggregator,
    n_unlabelled: float,
    prior: float,
    loss_fn: Callable,
) -> Callable:
    """Build a function that returns the positive-class and negative-class risks.

    The negative-class risk is the risk of accepting unlabelled texts minus the positives'
    contribution to it. A value below zero can only come from overfitting, so it is treated as zero.
    """

    def compute_risk(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unlabelled_as_negative = (
            aggregate(lambda rows, _: _summed_loss(-rows, weights, loss_fn))
            / n_unlabelled
        )
        positive_risk = _summed_loss(positives, weights, loss_fn) / len(positives)
        positive_as_negative = _summed_loss(-positives, weights, loss_fn) / len(
            positives
        )
        return (
            prior * positive_risk,
            unlabelled_as_negative - prior * positive_as_negative,
        )

    return compute_risk


def _balanced_logistic_risk(
    positives: np.ndarray, aggregate: _Aggregator, n_unlabelled: float
) -> Callable:
    """Build the risk function for balanced logistic regression of trusted vs. unlabelled texts."""

    def compute_risk(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unlabelled_risk = (
            aggregate(lambda rows, _: _summed_loss(-rows, weights, _logistic_loss))
            / n_unlabelled
        )
        total_risk = (
            _summed_loss(positives, weights, _logistic_loss) / len(positives)
            + unlabelled_risk
        )
        return total_risk, np.zeros_like(total_risk)

    return compute_risk


def _summed_loss(
    rows: np.ndarray, weights: np.ndarray, loss_fn: Callable
) -> np.ndarray:
    """Return the second-order expansion of the total loss around `weights`."""
    losses, gradients, curvatures = loss_fn(rows @ weights)
    return _pack_quadratic(losses.sum(), gradients @ rows, (rows.T * curvatures) @ rows)


def _pack_quadratic(
    value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Pack a second-order expansion into one matrix, so that expansions can be added and scaled."""
    return np.block([[hessian, gradient[:, None]], [gradient, 2 * value]])


def _evaluate_quadratic(quadratic: np.ndarray, step: np.ndarray) -> float:
    point = np.append(step, 1)
    return point @ quadratic @ point / 2


def _minimise(risk_fn: Callable, weights: np.ndarray, n_examples: int) -> np.ndarray:
    """Minimise the risk by damped Newton steps, with a ridge penalty that excludes the intercept.

    The intercept is the last weight. `risk_fn` returns two quadratic expansions around the given
    weights; the second is clipped at zero. Each call scans the corpus, and using the Hessian cuts
    the number of scans from hundreds to tens.
    """
    penalty = np.full_like(weights, 1e-4 + 0.1 / n_examples)
    penalty[-1] = 0
    zero_step = np.zeros_like(weights)

    def expand_at(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unclipped, clipped = risk_fn(point)
        ridge = _pack_quadratic(
            penalty @ point**2 / 2, penalty * point, np.diag(penalty)
        )
        return unclipped + ridge, clipped

    def evaluate_objective(
        unclipped: np.ndarray, clipped: np.ndarray, step: np.ndarray
    ) -> float:
        return _evaluate_quadratic(unclipped, step) + max(
            _evaluate_quadratic(clipped, step), 0
        )

    current, damping = expand_at(weights), 1e-3
    while True:
        step = _newton_step(*current, damping)
        predicted_reduction = evaluate_objective(
            *current, zero_step
        ) - evaluate_objective(*current, step)
        if not predicted_reduction > _TOLERANCE:
            return weights
        candidate = expand_at(weights + step)
        actual_reduction = evaluate_objective(*current, zero_step) - evaluate_objective(
            *candidate, zero_step
        )
        if actual_reduction > 0:
            weights, current = weights + step, candidate
        if actual_reduction > predicted_reduction / 2:
            damping = max(damping / 4, 1e-8)
        elif not actual_reduction > predicted_reduction / 10:
            damping = max(damping * 8, 1e-4)


def _newton_step(
    unclipped: np.ndarray, clipped: np.ndarray, damping: float
) -> np.ndarray:
    """Return the step that minimises `unclipped + max(clipped, 0)`.

    The minimum often lies where `clipped` is exactly zero. Bisection finds the multiplier on
    `clipped` that reaches this boundary.
    """

    def solve_step(multiplier: float) -> np.ndarray:
        combined = unclipped + multiplier * clipped
        eigenvalues, eigenvectors = np.linalg.eigh(combined[:-1, :-1])
        # Use absolute eigenvalues to move away from saddle points instead of towards them.
        return -eigenvectors @ (
            combined[-1, :-1] @ eigenvectors / (np.abs(eigenvalues) + damping)
        )

    if _evaluate_quadratic(clipped, base_step := solve_step(0)) <= 0:
        return base_step
    low, high, best_step = 0.0, 1.0, solve_step(1)
    while (
        _evaluate_quadratic(clipped, best_step) < -_TOLERANCE / 10
        and high - low > 1e-12
    ):
        middle = (low + high) / 2
        if _evaluate_quadratic(clipped, trial_step := solve_step(middle)) > 0:
            low = middle
        else:
            high, best_step = middle, trial_step
    return best_step


def _logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss of each margin, with its first and second derivatives."""
    error_prob = _sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def _sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sigmoid loss of each margin, with its first and second derivatives."""
    losses = _sigmoid(-margins)
    gradients = losses * (losses - 1)
    return losses, gradients, gradients * (2 * losses - 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2

"""Tests for risk model training, selection, persistence and scoring."""

import json
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier

from hangarworks.domain import IS_OPEN
from hangarworks.ingest.preview import FleetPreview
from hangarworks.jobs.score import score_open_events
from hangarworks.jobs.train import CANDIDATE_MODELS, select_model, train_risk_model
from hangarworks.model.boosted import fit_boosted
from hangarworks.model.encoding import learn_encoding
from hangarworks.model.features import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    build_features,
)
from hangarworks.model.logistic import fit_logistic
from hangarworks.model.split import TimeSplit, split_by_time
from hangarworks.model.store import ModelFolder, NoModelError
from hangarworks.operators.frames import with_sql_columns
from hangarworks.operators.lineage import materialize
from hangarworks.plans import training
from hangarworks.plans.scratch import create_seeded_warehouse
from hangarworks.reports.queues import build_at_risk_queue
from tests.support import (
    assert_same_rows,
    brute_force_average_precision,
    collect_sorted_tuples,
)


class DenseLogisticRegression:
    """Reference logistic regression, fitted in memory on a dense matrix."""

    def __init__(self, train):
        self.center = train[list(NUMERIC_FEATURES)].astype(float).mean()
        self.spread = (
            train[list(NUMERIC_FEATURES)].astype(float).std(ddof=0).replace(0, 1)
        )
        self.terms = self._encode(train).columns
        self.x = self.matrix(train)
        self.y = train[LABEL].to_numpy(float)
        self.weight = np.where(
            self.y == 1, 0.5 / self.y.mean(), 0.5 / (1 - self.y.mean())
        )
        self.penalised = self.terms != "intercept"
        self.best = np.zeros(len(self.terms))
        for _ in range(60):
            probability = 1 / (1 + np.exp(-self.x @ self.best))
            gradient = (
                self.x.T @ (self.weight * (probability - self.y))
                + self.penalised * self.best
            )
            variance = self.weight * probability * (1 - probability)
            hessian = (self.x.T * variance) @ self.x + np.diag(self.penalised)
            self.best -= np.linalg.solve(hessian, gradient) / 2

    def matrix(self, pdf):
        return (
            self._encode(pdf).reindex(columns=self.terms, fill_value=0).to_numpy(float)
        )

    def logits(self, pdf):
        return (self.matrix(pdf) * self.best).sum(axis=1)

    def objective(self, coefficients):
        logit = self.x @ coefficients
        loss = self.weight @ (np.logaddexp(0, logit) - self.y * logit)
        return loss + self.penalised @ coefficients**2 / 2

    def _encode(self, pdf):
        numeric_features = pdf[list(NUMERIC_FEATURES)].astype(float)
        scaled = ((numeric_features - self.center) / self.spread).fillna(0)
        one_hot = pd.get_dummies(pdf[list(CATEGORICAL_FEATURES)].astype(str))
        return pd.concat([scaled, one_hot], axis=1).assign(intercept=1)


@pytest.fixture(scope="module")
def odd_features(spark, odd_data):
    return materialize(build_features(FleetPreview(spark, odd_data)))


@pytest.fixture(scope="module")
def odd_split(odd_features):
    return split_by_time(odd_features)


def assert_optimal(train, coefficients=None):
    if coefficients is None:
        coefficients = fit_logistic(train, learn_encoding(train)).coefficients()
    fitted = coefficients.toPandas().set_index("term")
    reference = DenseLogisticRegression(train.toPandas())
    assert sorted(fitted.index) == sorted(reference.terms)
    actual = fitted.loc[reference.terms]
    min_objective = reference.objective(reference.best)
    assert reference.objective(actual.coefficient.to_numpy()) == pytest.approx(
        min_objective, rel=1e-9
    )
    assert actual.coefficient.to_numpy() == pytest.approx(reference.best, abs=1e-4)
    is_numeric = reference.terms.isin(NUMERIC_FEATURES)
    assert list(actual.n_rows) == list(
        np.where(is_numeric, len(reference.y), reference.x.sum(axis=0))
    )
    np.testing.assert_allclose(
        actual[is_numeric][["center", "spread"]].T, [reference.center, reference.spread]
    )


def test_logistic_fit_converges_to_optimum(spark, odd_data, odd_split):
    assert_optimal(odd_split.train, training.train_logistic_model(spark, odd_data))


def test_logistic_fit_handles_separable_constant_and_all_null_features(odd_split):
    assert_optimal(
        with_sql_columns(
            odd_split.train,
            exceeds_48h="int(hours_since_overhaul > 1900)",
            aircraft_tail="IF(aircraft_tail = 'T1', 'T1', event_id)",
            component_age_hours="double(NULL)",
            prior_event_count="7L",
        )
    )


def test_logistic_fit_converges_without_broadcasting_aircraft_tails(
    odd_split, as_if_large
):
    assert_optimal(odd_split.train)


def test_saved_logistic_model_scores_match_reference(
    spark, odd_data, odd_features, odd_split
):
    reference = DenseLogisticRegression(odd_split.train.toPandas())
    open_events = odd_features.where(IS_OPEN).toPandas()
    scored = (
        training.score_with_saved_model(spark, odd_data)
        .toPandas()
        .set_index("event_id")
    )
    assert len(scored) == len(open_events)
    scored = scored.loc[open_events.event_id]
    assert scored.logit.to_numpy() == pytest.approx(
        reference.logits(open_events), abs=1e-4
    )
    assert scored.risk_score.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-scored.logit.to_numpy()))
    )
    n_seen_levels = reference.matrix(open_events)[:, len(NUMERIC_FEATURES) : -1].sum(
        axis=1
    )
    assert (
        list(scored.n_unseen_levels) == list(5 - n_seen_levels)
        and scored.n_unseen_levels.any()
    )
    assert set(scored.model_version) == {1}


def test_backtest_refits_every_quarter(spark, odd_data, odd_split):
    labelled = odd_split.labelled.toPandas()
    expected = []
    for fold in range(4):
        cutoff, end = (
            labelled.opened_at.min() + pd.DateOffset(months=24 + 3 * n)
            for n in (fold, fold + 1)
        )
        train = labelled[labelled.opened_at < cutoff]
        test = labelled[labelled.opened_at.between(cutoff, end, "left")]
        average_precision = brute_force_average_precision(
            DenseLogisticRegression(train).logits(test), test[LABEL]
        )
        expected.append(
            (
                fold,
                cutoff.to_pydatetime(),
                len(train),
                len(test),
                test[LABEL].mean(),
                average_precision,
            )
        )
    assert_same_rows(training.rolling_backtest(spark, odd_data).collect(), expected)


def test_leap_day_cutoff_clamps_to_month_end(odd_split):
    split = TimeSplit(odd_split.labelled, datetime(2024, 2, 29, 13, 5))
    assert split.cutoff == datetime(2026, 2, 28, 13, 5)
    assert split.fold(27, 3).cutoff == datetime(2026, 5, 29, 13, 5)


def test_boosted_model_reports_same_drivers_for_all_open_events(
    spark, odd_data, odd_features
):
    drivers_df = training.boosted_global_drivers(spark, odd_data)
    assert collect_sorted_tuples(drivers_df, "event_id") == collect_sorted_tuples(
        odd_features.where(IS_OPEN), "event_id"
    )
    ((drivers_json,),) = set(collect_sorted_tuples(drivers_df, "top_drivers_json"))
    names, importances = zip(*(entry.values() for entry in json.loads(drivers_json)))
    assert len(set(names) & {*CATEGORICAL_FEATURES, *NUMERIC_FEATURES}) == 4
    assert (
        list(importances) == sorted(importances, reverse=True)
        and 0.5 <= sum(importances) <= 1
    )


@pytest.mark.parametrize(("settings", "n_trees"), [({}, 100), ({"n_trees": 7}, 7)])
def test_tree_count_defaults_to_100_and_is_configurable(
    spark, odd_data, tmp_path, monkeypatch, settings, n_trees
):
    def raise_with_tree_count(estimator, _):
        raise InterruptedError(f"{estimator.getMaxIter()} trees")

    monkeypatch.setattr(GBTClassifier, "fit", raise_with_tree_count)
    warehouse = create_seeded_warehouse(spark, odd_data)
    with pytest.raises(InterruptedError, match=f"^{n_trees} trees"):
        train_risk_model(warehouse, ModelFolder(spark, tmp_path), **settings)


def test_saved_boosted_model_preserves_scores_and_reports_top_feature(
    spark, odd_features, odd_split, tmp_path
):
    train = with_sql_columns(
        odd_split.train, exceeds_48h="int(hours_since_overhaul > 1200)"
    )
    model = fit_boosted(train, learn_encoding(train), maxIter=3)
    model_store = ModelFolder(spark, tmp_path)
    model_store.save(model, {})
    unseen_levels_df = with_sql_columns(
        odd_features,
        base_code="'IDLE'",
        aircraft_tail="'new'",
        component_age_hours="double(NULL)",
    )
    df = odd_features.unionByName(unseen_levels_df)
    columns = ("event_id", "risk_score", "to_json(drivers)")
    scored = collect_sorted_tuples(model_store.load().model.score(df), *columns)
    assert (
        scored == collect_sorted_tuples(model.score(df), *columns)
        and len(scored) == df.count()
    )
    (drivers,) = (
        json.loads(drivers_json) for drivers_json in {row[2] for row in scored}
    )
    assert len(drivers) == 4 and drivers[0]["feature"] == "hours_since_overhaul"


@pytest.mark.parametrize("kept", ["exceeds_48h = 0", "year(opened_at) < 2024", "false"])
def test_no_model_is_saved_without_both_classes_and_a_test_set(
    spark, odd_features, tmp_path, kept
):
    model_store = ModelFolder(spark, tmp_path)
    assert select_model(
        split_by_time(odd_features.where(kept)), model_store, CANDIDATE_MODELS
    ).isEmpty()
    assert model_store.metadata() == {}


def test_refresh_ranks_all_open_events_and_flags_top_decile(
    spark, odd_data, odd_features
):
    result = training.refresh_end_to_end(spark, odd_data)
    columns = (
        "event_id",
        "aircraft_tail",
        "base_code",
        "component_class",
        "priority_code",
    )
    assert collect_sorted_tuples(result, *columns) == collect_sorted_tuples(
        odd_features.where(IS_OPEN), *columns
    )
    ranked = result.toPandas().sort_values(
        ["risk_score", "event_id"], ascending=[False, True]
    )
    assert list(ranked.flagged) == [
        10 * rank < len(ranked) for rank in range(len(ranked))
    ]
    assert list(ranked.percentile_rank) == pytest.approx(
        list(ranked.risk_score.rank(pct=True))
    )
    assert set(ranked.selected_model) < set(CANDIDATE_MODELS)


def test_scoring_without_model_raises(spark, warehouse, tmp_path):
    with pytest.raises(NoModelError, match="Train one"):
        score_open_events(warehouse, ModelFolder(spark, tmp_path / "models"))


def test_queue_is_empty_before_scoring_and_validates_capacity(warehouse):
    assert build_at_risk_queue(warehouse).isEmpty()
    with pytest.raises(ValueError, match="1 to 100"):
        build_at_risk_queue(warehouse, capacity_pct=0)

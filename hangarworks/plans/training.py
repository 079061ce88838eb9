"""Queries that build features and fit models."""

from pyspark.sql import DataFrame, SparkSession

from hangarworks.ingest.preview import FleetPreview
from hangarworks.jobs import refresh, train
from hangarworks.model import backtest, features
from hangarworks.model.boosted import fit_boosted
from hangarworks.model.drift import feature_drift
from hangarworks.model.encoding import encode_terms, learn_encoding
from hangarworks.model.linear import TERM_COLUMNS
from hangarworks.model.logistic import fit_logistic
from hangarworks.model.split import split_by_time, split_with_open_events
from hangarworks.operators.frames import with_sql_columns, create_literal_df
from hangarworks.plans.scratch import (
    create_empty_model_store,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from hangarworks.sources.raw import RawFolder


def build_features(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Build the feature table shared by training and scoring from the stored events."""
    return features.build_features(create_seeded_warehouse(spark, raw_folder))


def time_split_summary(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the size, time range and base rate of the two-year training set and the test set."""
    events_df = FleetPreview(spark, raw_folder).events(
        "opened_at", "status", features.LABEL
    )
    return split_by_time(events_df).summary()


def encode_features(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Encode all events for the linear model, using training set category levels and scaling."""
    features_df = _build_preview_features(spark, raw_folder)
    return encode_terms(features_df, split_by_time(features_df).train)


def feature_drift_report(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Measure feature drift in the test set and open events relative to the training set."""
    return feature_drift(_build_preview_features(spark, raw_folder))


def train_logistic_model(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Fit the logistic model on the training set and return its coefficients."""
    split = split_by_time(_build_preview_features(spark, raw_folder))
    encoding = learn_encoding(split.train)
    if not encoding.has_both_labels:
        return create_literal_df(spark, TERM_COLUMNS)
    return fit_logistic(split.train, encoding).coefficients()


def train_boosted_model(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Fit boosted trees on the training set and score the test set."""
    output_schema = {"event_id": "string", "exceeds_48h": "int", "risk_score": "double"}
    split = split_by_time(_build_preview_features(spark, raw_folder))
    encoding = learn_encoding(split.train)
    if not encoding.has_both_labels:
        return create_literal_df(spark, output_schema)
    return (
        fit_boosted(split.train, encoding).score(split.test).selectExpr(*output_schema)
    )


def boosted_global_drivers(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Score open events with boosted trees and add the model's four most important features."""
    output_schema = {
        "event_id": "string",
        "risk_score": "double",
        "top_drivers_json": "string",
    }
    split, open_events_df = split_with_open_events(
        _build_preview_features(spark, raw_folder)
    )
    encoding = learn_encoding(split.train)
    if not encoding.has_both_labels:
        return create_literal_df(spark, output_schema)
    scored_df = fit_boosted(split.train, encoding).score(open_events_df)
    return with_sql_columns(scored_df, top_drivers_json="to_json(drivers)").selectExpr(
        *output_schema
    )


def score_with_saved_model(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Fit and save the logistic model, then reload it and score the open events."""
    output_schema = {
        "event_id": "string",
        "logit": "double",
        "risk_score": "double",
        "n_unseen_levels": "int",
        "model_version": "int",
    }
    split, open_events_df = split_with_open_events(
        _build_preview_features(spark, raw_folder)
    )
    encoding = learn_encoding(split.train)
    if not encoding.has_both_labels:
        return create_literal_df(spark, output_schema)
    model_store = create_empty_model_store(spark)
    model_store.save(
        fit_logistic(split.train, encoding), train.build_training_metadata(encoding)
    )
    stored_model = model_store.load()
    scored_df = stored_model.model.score(open_events_df)
    return with_sql_columns(
        scored_df, model_version=f"{stored_model.version:d}"
    ).selectExpr(*output_schema)


def rolling_backtest(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute the logistic model's average precision for four quarters, retraining before each."""
    return backtest.rolling_backtest(
        split_by_time(_build_preview_features(spark, raw_folder))
    )


def train_risk_model(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Run the training job and compare its two candidate models on the test set."""
    return train.train_risk_model(
        create_seeded_warehouse(spark, raw_folder), create_empty_model_store(spark)
    )


def refresh_end_to_end(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Load, train and score from scratch, then flag the open events within planner capacity."""
    reader = RawFolder(spark, raw_folder)
    return refresh.refresh(
        reader, create_empty_warehouse(spark), create_empty_model_store(spark)
    )


def _build_preview_features(spark: SparkSession, raw_folder: str) -> DataFrame:
    return features.build_features(FleetPreview(spark, raw_folder))

"""Queries that score events with the model stored in the raw folder and evaluate it."""

from pyspark.sql import DataFrame, SparkSession

from hangarworks.domain import DEFAULT_CAPACITY_PCT, IS_FINISHED, IS_OPEN
from hangarworks.functions.dates import month_start
from hangarworks.ingest.preview import FleetPreview
from hangarworks.jobs import score
from hangarworks.model import evaluation
from hangarworks.model.features import build_features
from hangarworks.model.split import split_by_time
from hangarworks.model.store import ModelFolder
from hangarworks.operators.frames import with_sql_columns
from hangarworks.operators.lineage import materialize
from hangarworks.plans.scratch import create_empty_model_store, create_seeded_warehouse
from hangarworks.reports import queues
from hangarworks.sources.tables import SCORED_EVENTS
from hangarworks.sources.warehouse import Warehouse


def score_open_events(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Run the scoring job and return each open event's risk score, percentile rank and drivers."""
    return (
        _build_scored_warehouse(spark, raw_folder)
        .read(SCORED_EVENTS)
        .drop("prior_event_count")
    )


def at_risk_queue(
    spark: SparkSession, raw_folder: str, capacity_pct: int | None = None
) -> DataFrame:
    """Run the scoring job and return the highest-risk open events within planner capacity."""
    warehouse = _build_scored_warehouse(spark, raw_folder)
    return queues.build_at_risk_queue(
        warehouse, ModelFolder(spark, raw_folder), capacity_pct
    )


def queue_overview(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Run the scoring job with a copy of the stored model and return queue summary metrics."""
    model_store = create_empty_model_store(spark)
    model_store.save(
        ModelFolder(spark, raw_folder).load().model,
        {"capacity_pct": DEFAULT_CAPACITY_PCT},
    )
    warehouse = create_seeded_warehouse(spark, raw_folder)
    score.score_open_events(warehouse, model_store)
    return queues.build_queue_overview(warehouse, model_store)


def score_drivers(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the four largest contributions to each open event's logit, one per row."""
    drivers_df = _score_events(spark, raw_folder, IS_OPEN).selectExpr(
        "event_id", "posexplode(drivers)"
    )
    return drivers_df.selectExpr("event_id", "pos + 1 AS driver_rank", "col.*")


def top_risk_events(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the ten open events with the highest risk scores."""
    return queues.get_top_risk_events(_score_events(spark, raw_folder, IS_OPEN))


def risk_score_distribution(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Rank all open events by risk score and flag those within planner capacity."""
    scored_df = _score_events(spark, raw_folder, IS_OPEN).selectExpr(
        "event_id", "risk_score"
    )
    return queues.build_score_distribution(materialize(scored_df))


def base_risk_queues(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the queue of high-risk open events for each base."""
    scored_df = _score_events(spark, raw_folder, IS_OPEN).selectExpr(
        "event_id", "base_code", "aircraft_tail", "component_class", "risk_score"
    )
    return queues.build_base_queues(materialize(scored_df))


def approx_risk_thresholds(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Estimate the score threshold for flagging open events at each capacity."""
    return queues.estimate_thresholds(_score_events(spark, raw_folder, IS_OPEN))


def evaluate_stored_model(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute test set average precision, plus precision and recall at planner capacity."""
    return evaluation.evaluate(_score_held_out_events(spark, raw_folder))


def precision_recall_curve(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute the full precision-recall curve on the test set."""
    return evaluation.precision_recall_curve(_score_held_out_events(spark, raw_folder))


def capacity_sweep(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count the long repairs in the test set that would be flagged at each capacity."""
    return evaluation.capacity_sweep(_score_held_out_events(spark, raw_folder))


def evaluate_by_segment(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Evaluate the model by base and component class to find poor ranking or over-flagging."""
    segment_columns = ["base_code", "component_class"]
    return evaluation.evaluate_by_segment(
        _score_held_out_events(spark, raw_folder), segment_columns
    )


def approx_average_precision(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Estimate monthly average precision over the full history, to within 0.01."""
    scored_df = with_sql_columns(
        _score_events(spark, raw_folder, IS_FINISHED),
        month_start=month_start("opened_at"),
    )
    return evaluation.estimate_average_precision(scored_df, ["month_start"])


def _build_scored_warehouse(spark: SparkSession, raw_folder: str) -> Warehouse:
    warehouse = create_seeded_warehouse(spark, raw_folder)
    score.score_open_events(warehouse, ModelFolder(spark, raw_folder))
    return warehouse


def _score_events(spark: SparkSession, raw_folder: str, condition: str) -> DataFrame:
    model = ModelFolder(spark, raw_folder).load().model
    fleet = FleetPreview(spark, raw_folder)
    return model.score(
        build_features(fleet, condition, rare=condition == IS_OPEN),
        like=fleet.event_keys(),
    )


def _score_held_out_events(spark: SparkSession, raw_folder: str) -> DataFrame:
    model = ModelFolder(spark, raw_folder).load().model
    return model.score(
        split_by_time(build_features(FleetPreview(spark, raw_folder))).test
    )

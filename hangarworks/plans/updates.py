"""Queries over the incremental update batches that follow the full event extract."""

from pyspark.sql import DataFrame, SparkSession

from hangarworks.ingest.events import get_latest_versions
from hangarworks.ingest.preview import FleetPreview
from hangarworks.jobs.feature_table import rebuild_feature_table, refresh_feature_table
from hangarworks.jobs.merge import merge_event_updates
from hangarworks.jobs.score import score_open_events
from hangarworks.model.store import ModelFolder
from hangarworks.operators.lineage import materialize
from hangarworks.operators.lookup import join_lookup
from hangarworks.operators.rules import filter_accepted
from hangarworks.plans.scratch import create_seeded_warehouse
from hangarworks.reports import queues, versions
from hangarworks.sources.raw import RawFolder
from hangarworks.sources.tables import FACT_EVENTS, SCORED_EVENTS
from hangarworks.sources.warehouse import Warehouse


def upsert_event_updates(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Upsert all update batches and return the resulting event fact table."""
    warehouse = create_seeded_warehouse(spark, raw_folder)
    _merge_updates(warehouse, raw_folder)
    return warehouse.events()


def update_batch_audit(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count the rejected, superseded, inserted, updated and ignored rows per update batch."""
    fleet = FleetPreview(spark, raw_folder)
    history_df = fleet.raw.events()
    updates_df = fleet.raw.event_updates()
    update_ids_df = updates_df.select("event_id").distinct()
    matched_df = join_lookup(
        history_df, update_ids_df, "event_id", "semi", like=history_df
    )
    existing_df = get_latest_versions(
        filter_accepted(fleet.checked_events(matched_df)), list(FACT_EVENTS.columns)
    )
    return versions.compute_batch_outcomes(
        fleet.checked_events(updates_df), existing_df
    )


def reopened_events(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Find events that were closed in one extract and reopened in a later one."""
    fleet = FleetPreview(spark, raw_folder)
    updates_df = fleet.raw.event_updates().drop("batch_id")
    all_versions_df = fleet.raw.events().unionByName(
        updates_df, allowMissingColumns=True
    )
    return versions.find_reopened_events(
        filter_accepted(fleet.checked_events(all_versions_df))
    )


def refresh_features_after_updates(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Write the feature table, merge the update batches and return the changed feature rows."""
    warehouse = create_seeded_warehouse(spark, raw_folder)
    rebuild_feature_table(warehouse)
    return refresh_feature_table(warehouse, _merge_updates(warehouse, raw_folder))


def rescore_after_updates(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Score with the stored model before and after merging updates, then compare the queues."""
    warehouse = create_seeded_warehouse(spark, raw_folder)
    model_store = ModelFolder(spark, raw_folder)
    score_open_events(warehouse, model_store)
    before_df = materialize(
        warehouse.read(SCORED_EVENTS).selectExpr("event_id", "risk_score")
    )
    _merge_updates(warehouse, raw_folder)
    score_open_events(warehouse, model_store)
    return queues.compare_queues(before_df, warehouse.read(SCORED_EVENTS))


def _merge_updates(warehouse: Warehouse, raw_folder: str) -> DataFrame:
    reader = RawFolder(warehouse.spark, raw_folder)
    return merge_event_updates(warehouse, reader.event_updates(), reader.base_aliases())

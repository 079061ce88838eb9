"""Compute the risk score, percentile rank and top risk drivers of every open event."""

from pyspark.sql import DataFrame

from hangarworks.domain import IS_OPEN
from hangarworks.functions.dates import time_literal, utc_now
from hangarworks.model.features import build_features
from hangarworks.model.store import ModelFolder, StoredModel
from hangarworks.operators.frames import with_sql_columns
from hangarworks.operators.lineage import materialize
from hangarworks.operators.lookup import join_lookup
from hangarworks.operators.ordered import compute_percentile_ranks
from hangarworks.sources.tables import SCORED_EVENTS
from hangarworks.sources.warehouse import Warehouse

_UNRANKED_COLUMNS = tuple(
    name for name in SCORED_EVENTS.columns if name != "percentile_rank"
)


def score_open_events(warehouse: Warehouse, models: ModelFolder) -> int:
    """Score all open events with the current model and overwrite the scored events table.

    Returns the number of open events. Raises `NoModelError` without writing anything if no model
    has been saved.
    """
    stored_model = models.load()
    return _publish_scores(warehouse, _compute_scores(warehouse, stored_model))


def rescore_components(
    warehouse: Warehouse, stored_model: StoredModel, components_df: DataFrame
) -> int:
    """Incrementally rescore the given `component_id`s after their events have changed.

    Scores do not depend on other components' events, so the remaining rows keep their scores and
    only their percentile ranks change. The table must have been scored with the same model.
    """
    rescored_df = _compute_scores(warehouse, stored_model, components_df)
    existing_df = warehouse.read(SCORED_EVENTS).selectExpr(*_UNRANKED_COLUMNS)
    unchanged_df = join_lookup(
        existing_df, components_df, "component_id", "anti", like=existing_df
    )
    return _publish_scores(warehouse, rescored_df.unionByName(unchanged_df))


def _compute_scores(
    warehouse: Warehouse,
    stored_model: StoredModel,
    components_df: DataFrame | None = None,
) -> DataFrame:
    features_df = build_features(warehouse, IS_OPEN, components_df, rare=True)
    return with_sql_columns(
        stored_model.model.score(features_df, like=warehouse.event_keys()),
        top_drivers_json="to_json(drivers)",
        model_version=f"{stored_model.version:d}",
    ).selectExpr(*_UNRANKED_COLUMNS)


def _publish_scores(warehouse: Warehouse, scores_df: DataFrame) -> int:
    scores_df = materialize(scores_df)
    ranked_df = join_lookup(
        scores_df,
        compute_percentile_ranks(scores_df, "risk_score"),
        "risk_score",
        like=scores_df,
    )
    return warehouse.replace(
        SCORED_EVENTS, with_sql_columns(ranked_df, scored_at=time_literal(utc_now()))
    )

"""End-to-end pipeline: load, train, score and build the planners' queue."""

from pyspark.sql import DataFrame

from hangarworks.domain import FULL_HISTORY_BATCH
from hangarworks.jobs.load import load_warehouse
from hangarworks.jobs.score import score_open_events
from hangarworks.jobs.train import train_risk_model
from hangarworks.model.boosted import DEFAULT_TREES
from hangarworks.model.store import ModelFolder
from hangarworks.reports.queues import flag_open_events
from hangarworks.sources.raw import RawFolder
from hangarworks.sources.warehouse import Warehouse


def refresh(
    reader: RawFolder,
    warehouse: Warehouse,
    models: ModelFolder,
    batch_id: str = FULL_HISTORY_BATCH,
    n_trees: int = DEFAULT_TREES,
) -> DataFrame:
    """Run every stage in order and return the open events, flagging those within capacity.

    Stages share only persisted state, so each can also run independently. If training produces
    no model, scoring uses a previously saved one, or is skipped if none exists.
    """
    load_warehouse(reader, warehouse, batch_id)
    train_risk_model(warehouse, models, n_trees=n_trees)
    if models.metadata():
        score_open_events(warehouse, models)
    return flag_open_events(warehouse, models)

"""Temporary warehouses and model stores scoped to the application's lifetime."""

from functools import partial

from pyspark.sql import SparkSession

from hangarworks.domain import FULL_HISTORY_BATCH
from hangarworks.ingest.preview import FleetPreview
from hangarworks.jobs.load import SOURCES, load_warehouse
from hangarworks.model.store import ModelFolder
from hangarworks.session import run_concurrently
from hangarworks.sources import tables
from hangarworks.sources.files import create_scratch_folder
from hangarworks.sources.raw import RawFolder
from hangarworks.sources.warehouse import Warehouse


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch folder."""
    return Warehouse(spark, create_scratch_folder(spark))


def create_empty_model_store(spark: SparkSession) -> ModelFolder:
    """Create an empty model store in a new scratch folder."""
    return ModelFolder(spark, create_scratch_folder(spark))


def create_loaded_warehouse(
    spark: SparkSession, raw_folder: str, *sources: str
) -> Warehouse:
    """Create a scratch warehouse and run the load job for the given sources (default: all)."""
    warehouse = create_empty_warehouse(spark)
    load_warehouse(
        RawFolder(spark, raw_folder), warehouse, sources=sources or tuple(SOURCES)
    )
    return warehouse


def create_seeded_warehouse(
    spark: SparkSession, raw_folder: str, *, events: bool = True
) -> Warehouse:
    """Seed a scratch warehouse for downstream jobs with aircraft, components and optional events."""
    warehouse = create_empty_warehouse(spark)
    fleet = FleetPreview(spark, raw_folder)
    seed_data = {
        tables.DIM_AIRCRAFT: fleet.aircraft(),
        tables.DIM_COMPONENT: fleet.components(),
    }
    if events:
        seed_data[tables.FACT_EVENTS] = fleet.events()
    write_tasks = (
        partial(warehouse.replace, *entry, FULL_HISTORY_BATCH)
        for entry in seed_data.items()
    )
    run_concurrently(spark, *write_tasks)
    return warehouse

"""Shuffle and sort costs of building and refreshing features. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from hangarworks.ingest.preview import FleetPreview
from hangarworks.jobs import score
from hangarworks.model.features import build_features
from hangarworks.model.store import ModelFolder
from hangarworks.operators.frames import with_sql_columns
from hangarworks.operators.lineage import materialize
from hangarworks.operators.lookup import join_lookup
from hangarworks.plans.scratch import create_seeded_warehouse
from hangarworks.plans.updates import refresh_features_after_updates
from hangarworks.session import (
    BROADCAST_LIMIT_SETTING,
    MIN_SLICE_ROWS_SETTING,
    temporary_settings,
)
from hangarworks.sources.tables import FACT_EVENTS, SCORED_EVENTS
from tests.fleets import LOOKUPS, SCHEMAS, aircraft, component, make_event, write_table
from tests.support import get_executed_plan, count_shuffled_rows, collect_sorted_tuples

N_EVENTS = 1200


@pytest.fixture
def busy_fleet(spark, tmp_path):
    """A raw folder with too many components to broadcast and half the events on one hot key."""
    rows_by_table = LOOKUPS | {
        "raw_aircraft": [aircraft()],
        "raw_components": [
            component(f"C{n}", component_class=("actuator", "landing_gear")[n % 2])
            for n in range(300)
        ],
        "raw_events": [
            make_event(f"E{n}", component_id=f"C{n % 2 * (n // 2 % 300)}")
            for n in range(N_EVENTS)
        ],
    }
    for name in SCHEMAS:
        write_table(tmp_path / f"{name}.parquet", name, rows_by_table.get(name, []))
    with temporary_settings(
        spark, {BROADCAST_LIMIT_SETTING: "1024", MIN_SLICE_ROWS_SETTING: "50"}
    ):
        yield str(tmp_path)


def test_lookup_join_sorts_only_when_lookup_partitions_are_large(spark):
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    df = spark.range(3000).selectExpr("id", "IF(id < 1500, id, 7) AS key")
    expected = [(n, -n if n < 1000 else None if n < 1500 else -7) for n in range(3000)]
    for limit, expect_sort in (("8000", False), ("1000", True)):
        with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
            joined_df = join_lookup(df, lookup_df, "key", like=df)
            assert ("Sort" in get_executed_plan(joined_df)) == expect_sort
            assert collect_sorted_tuples(joined_df, "id", "value") == expected


def test_history_of_many_components_is_shuffled_once_and_not_checkpointed(
    spark, busy_fleet, monkeypatch
):
    warehouse = create_seeded_warehouse(spark, busy_fleet)
    affected_df = materialize(
        spark.range(100).selectExpr("concat('C', id) AS component_id")
    )
    expected = collect_sorted_tuples(
        build_features(warehouse).filter("int(substr(component_id, 2)) < 100")
    )
    checkpointed_columns = []
    checkpoint = type(affected_df).checkpoint
    monkeypatch.setattr(
        type(affected_df),
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or checkpoint(df),
    )
    features = build_features(warehouse, of_components=affected_df)
    assert "event_id" not in checkpointed_columns
    assert (
        len(expected)
        <= count_shuffled_rows(features, "hours_since_overhaul")
        < N_EVENTS
    )
    assert collect_sorted_tuples(features) == expected


def test_scoring_scans_history_once_and_sorts_only_components_with_open_events(
    spark, busy_fleet, odd_data, monkeypatch
):
    warehouse = create_seeded_warehouse(spark, busy_fleet)
    events = with_sql_columns(
        warehouse.events(), status="IF(event_id LIKE 'E%0_', 'Open', 'Closed')"
    )
    warehouse.replace(FACT_EVENTS, events, *warehouse.loads(FACT_EVENTS))
    columns = ("event_id", "component_class", "prior_event_count")
    expected = collect_sorted_tuples(
        build_features(warehouse).filter("status = 'Open'"), *columns
    )
    checkpointed_dfs = []
    checkpoint = type(events).checkpoint
    monkeypatch.setattr(
        type(events),
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or checkpoint(df),
    )
    score.score_open_events(warehouse, ModelFolder(spark, odd_data))
    assert (
        collect_sorted_tuples(warehouse.read(SCORED_EVENTS), *columns) == expected != []
    )
    history_files = set(warehouse.events().inputFiles())
    (sorted_df,) = (
        df
        for df in checkpointed_dfs
        if "event_id" in df.columns and history_files <= {*df.inputFiles()}
    )
    assert get_executed_plan(sorted_df).count("FileScan parquet [event_id") == 1
    assert count_shuffled_rows(sorted_df, "opened_at") < N_EVENTS * 3 / 4


@pytest.mark.parametrize("load", ["", "plain", "a b+c/~*%=é"])
def test_single_load_write_skips_sort_by_load_id(
    spark, odd_data, warehouse, monkeypatch, load
):
    events = materialize(FleetPreview(spark, odd_data).events())
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, path)

    def get_partition_dirs():
        return {path.split("/")[-2] for path in warehouse.events().inputFiles()}

    warehouse.replace_loads(
        FACT_EVENTS, with_sql_columns(events, load_id=f"'{load}'"), []
    )
    expected_dirs = get_partition_dirs()
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    assert warehouse.replace(FACT_EVENTS, events, load) == events.count()
    assert plans[0].startswith("Sort [opened_at")
    assert get_partition_dirs() == expected_dirs
    assert set(
        collect_sorted_tuples(warehouse.stored_rows(FACT_EVENTS), "load_id")
    ) == {(load,)}

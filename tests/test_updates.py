"""Tests for merging event updates, replaying quarantined records and refreshing the feature table."""

from datetime import date
from pathlib import Path

import pytest

from hangarworks.jobs.feature_table import rebuild_feature_table, refresh_feature_table
from hangarworks.jobs.load import load_warehouse
from hangarworks.jobs.merge import merge_event_updates, rollback_batch
from hangarworks.jobs.replay import replay_quarantined_events
from hangarworks.model.features import build_features
from hangarworks.operators.frames import create_literal_df
from hangarworks.sources.extracts import UPDATE_FIELDS
from hangarworks.sources.raw import ALIAS_COLUMNS, RawFolder
from hangarworks.sources.tables import (
    DIM_DATE,
    FACT_EVENTS,
    FEATURES,
    QUALITY_METRICS,
    QUARANTINE,
)
from hangarworks.sources.warehouse import Warehouse
from tests.fleets import aircraft, component, make_event, write_fleet
from tests.support import collect_sorted_tuples

EARLY = "2020-01-01 00:00:00"
LATER = "2024-04-01 00:00:00"


@pytest.fixture
def raw(spark, warehouse, tmp_path):
    """Load raw test data into the warehouse and return its source reader."""
    raw_dir = write_fleet(
        tmp_path / "raw",
        raw_aircraft=[aircraft(), aircraft(None)],
        raw_components=[component("C1"), component("C2"), component("C3")],
        raw_events=[
            make_event("E1"),
            make_event("E2", status="Open", closed_at=None),
            make_event("E3", component_id="C3"),
            make_event("E1", base_code="Elv Field", record_loaded_at=LATER),
            make_event("E4", base_code="Elv Field", opened_at="2024-03-01 00:00:00"),
            make_event("E5", base_code="Elv Field", status="Pending"),
            make_event("E6", base_code="Nowhere"),
            make_event(
                "E3", base_code="Elv Field", opened_at=EARLY, record_loaded_at=EARLY
            ),
        ],
    )
    reader = RawFolder(spark, raw_dir)
    load_warehouse(reader, warehouse, sources=["aircraft", "components", "events"])
    return reader


def merge_updates(warehouse, raw, batch_id, *rows):
    schema = dict.fromkeys(UPDATE_FIELDS, "string")
    updates_df = create_literal_df(
        raw.spark, schema, (row | {"batch_id": batch_id} for row in rows)
    )
    return merge_event_updates(warehouse, updates_df, raw.base_aliases())


def test_merge_is_idempotent_and_preserves_history_files(warehouse, raw):
    history_files = set(Path(warehouse.folder, FACT_EVENTS.name).rglob("*.parquet"))
    updates = (
        make_event("E1", status="Open", record_loaded_at="2024-01-01 00:00:00"),
        make_event("E2", record_loaded_at=LATER),
        make_event("E7", opened_at="2024-03-05 10:00:00"),
        make_event("E3", status="?"),
    )
    merge_updates(warehouse, raw, "week 1", *updates)
    merge_updates(warehouse, raw, "week 1", *reversed(updates))
    merge_updates(warehouse, raw, "week 1", make_event("E8"))
    assert collect_sorted_tuples(
        warehouse.events("event_id", "status", "batch_id")
    ) == [
        ("E1", "Closed", "full_history_load"),
        ("E2", "Closed", "week 1"),
        ("E3", "Closed", "full_history_load"),
        ("E7", "Closed", "week 1"),
        ("E8", "Closed", "week 1"),
    ]
    quarantined_df = warehouse.read(QUARANTINE).filter("batch_id = 'week 1'")
    assert collect_sorted_tuples(quarantined_df, "record_key", "rule_broken") == [
        ("E3", "invalid_status")
    ]
    assert collect_sorted_tuples(warehouse.read(DIM_DATE), "date") == [
        (date(2024, 3, day),) for day in range(5, 10)
    ]
    assert all(path.exists() for path in history_files)


def test_extended_batch_counts_each_record_once_after_failure(
    warehouse, raw, monkeypatch
):
    updates = [
        make_event("E7"),
        make_event("E8", status="?"),
        make_event("E9"),
        make_event("E10", status="?"),
    ]
    merge_updates(warehouse, raw, "week 1", *updates[:2])
    original_add = Warehouse.add

    def fail_on_merged_records_write(self, table, *args):
        if table.name == "merged_records":
            raise OSError("storage unavailable")
        return original_add(self, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "add", fail_on_merged_records_write)
        merge_updates(warehouse, raw, "week 1", *updates[:3])
    merge_updates(warehouse, raw, "week 1", *updates)
    batch_filter = "batch_id = 'week 1'"
    assert collect_sorted_tuples(
        warehouse.read(QUARANTINE).filter(batch_filter), "record_key"
    ) == [("E10",), ("E8",)]
    validation_metrics_df = warehouse.read(QUALITY_METRICS).filter(
        f"{batch_filter} AND stage = 'validate'"
    )
    assert collect_sorted_tuples(
        validation_metrics_df, "sum(rows_in)", "sum(rows_out)"
    ) == [(4, 2)]


def test_date_dimension_reflects_only_latest_versions(warehouse, raw):
    merge_updates(
        warehouse,
        raw,
        "stale",
        make_event("E1", opened_at=EARLY, record_loaded_at=EARLY),
    )
    assert collect_sorted_tuples(warehouse.read(DIM_DATE), "date_id") == [(20240309,)]
    merge_updates(
        warehouse,
        raw,
        "typo",
        make_event("E1", opened_at=EARLY, record_loaded_at=LATER),
    )
    assert warehouse.read(DIM_DATE).count() == 1530
    merge_updates(
        warehouse,
        raw,
        "mended",
        make_event("E1", record_loaded_at="2024-05-01 00:00:00"),
    )
    assert collect_sorted_tuples(warehouse.read(DIM_DATE), "date_id") == [(20240309,)]


@pytest.mark.parametrize("large", [False, True])
def test_batch_rollback_or_empty_reload_restores_previous_state(
    warehouse, raw, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")

    def snapshot_tables():
        affected_tables = (FACT_EVENTS, DIM_DATE, QUARANTINE, QUALITY_METRICS)
        return [
            collect_sorted_tuples(warehouse.read(table)) for table in affected_tables
        ]

    updates = (
        make_event("E1", status="Open", record_loaded_at=LATER),
        make_event("E7", opened_at="2024-03-01 00:00:00"),
        make_event("E8", status="?"),
    )
    before_merge = snapshot_tables()
    merge_updates(warehouse, raw, "w1", *updates)
    after_merge = snapshot_tables()
    for _ in range(2):
        rollback_batch(warehouse, "w1")
    assert snapshot_tables() == before_merge != after_merge
    merge_updates(warehouse, raw, "w1", *updates)
    assert snapshot_tables() == after_merge
    load_warehouse(
        RawFolder(raw.spark, write_fleet(tmp_path / "none")),
        warehouse,
        "w1",
        ["events"],
    )
    assert snapshot_tables()[:3] == before_merge[:3]


def test_noop_replay_writes_no_files(warehouse, raw):
    paths_before = set(Path(warehouse.folder).rglob("*"))
    assert replay_quarantined_events(warehouse, raw.base_aliases()) == 0
    assert set(Path(warehouse.folder).rglob("*")) == paths_before


def test_merge_rebuilds_empty_date_dimension(warehouse, raw):
    warehouse.replace(DIM_DATE, warehouse.read(DIM_DATE).limit(0))
    merge_updates(
        warehouse, raw, "week 1", make_event("E7", opened_at="2024-03-08 10:00:00")
    )
    assert collect_sorted_tuples(warehouse.read(DIM_DATE), "date_id") == [
        (20240308,),
        (20240309,),
    ]


def test_failed_replay_can_be_retried(spark, warehouse, raw, monkeypatch):
    new_alias_df = create_literal_df(
        spark, ALIAS_COLUMNS, [{"spelling": "elv field", "base_code": "ELV"}]
    )
    aliases_df = raw.base_aliases().unionByName(new_alias_df)
    original_ids = set(
        collect_sorted_tuples(warehouse.stored_rows(QUARANTINE), "quarantine_id")
    )
    original_replace_loads = Warehouse.replace_loads

    def fail_on_quarantine_write(self, table, *args):
        if table is QUARANTINE:
            raise OSError("storage unavailable")
        return original_replace_loads(self, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "replace_loads", fail_on_quarantine_write)
        replay_quarantined_events(warehouse, aliases_df)
    for n_recovered in (3, 0):
        assert replay_quarantined_events(warehouse, aliases_df) == n_recovered
        events = collect_sorted_tuples(warehouse.events("event_id", "base_code"))
        assert events == [("E1", "ELV"), ("E2", "NTH"), ("E3", "NTH"), ("E4", "ELV")]
        assert collect_sorted_tuples(
            warehouse.read(QUARANTINE), "record_key", "rule_broken"
        ) == [
            ("E5", "invalid_status"),
            ("E6", "unknown_base_code"),
            (None, "missing_aircraft_tail"),
        ]
    assert (
        set(collect_sorted_tuples(warehouse.stored_rows(QUARANTINE), "quarantine_id"))
        < original_ids
    )
    assert warehouse.read(DIM_DATE).count() == 9


def test_incremental_feature_refresh_matches_full_rebuild(warehouse, raw):
    assert rebuild_feature_table(warehouse) == 3
    reassigned_event = make_event("E1", component_id="C2", record_loaded_at=LATER)
    merged = merge_updates(
        warehouse, raw, "week 1", reassigned_event, make_event("E0", component_id="C2")
    )
    changes_df = refresh_feature_table(warehouse, merged)
    columns = ("event_id", "old_prior_event_count", "prior_event_count", "change_kind")
    assert collect_sorted_tuples(changes_df, *columns) == [
        ("E0", None, 0, "inserted"),
        ("E1", 0, 1, "changed"),
        ("E2", 1, 0, "changed"),
    ]
    assert refresh_feature_table(warehouse, merged).count() == 0
    assert collect_sorted_tuples(warehouse.read(FEATURES)) == collect_sorted_tuples(
        build_features(warehouse)
    )

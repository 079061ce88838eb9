"""Shuffle costs of large loads. All test data is synthetic."""

import pytest

from hangarworks.ingest.preview import FleetPreview
from hangarworks.jobs.load import load_warehouse
from hangarworks.operators.lineage import materialize
from hangarworks.session import (
    BROADCAST_LIMIT_SETTING,
    MIN_SLICE_ROWS_SETTING,
    temporary_settings,
)
from hangarworks.sources import extracts, tables
from hangarworks.sources.extracts import read_extract
from hangarworks.sources.raw import RawFolder
from tests.fleets import LOOKUPS, SCHEMAS, aircraft, component, make_event, write_table
from tests.support import count_shuffled_rows, collect_sorted_tuples

N_EVENTS = 2000


@pytest.fixture
def raw(spark, tmp_path):
    """A raw source with too many components to broadcast and a few orphan and duplicate events."""
    base_code_variants = ("NTH", "north field")
    events = [
        make_event(
            f"E{n}",
            component_id=f"C{n % 500}",
            base_code=base_code_variants[n % 2],
            notes=f"note {n}",
        )
        for n in range(N_EVENTS)
    ]
    events += [
        make_event("E1", record_loaded_at="2024-04-01 00:00:00"),
        make_event("E2", record_loaded_at="2024-01-01 00:00:00"),
        make_event("E3", component_id="gone", record_loaded_at="2024-04-01 00:00:00"),
        make_event("E4", component_id=None),
        make_event(None),
        events[5],
    ]
    rows_by_table = LOOKUPS | {
        "raw_aircraft": [aircraft()],
        "raw_components": [component(f"C{n}") for n in range(500)],
        "raw_events": events,
    }
    folder = tmp_path / "raw"
    folder.mkdir()
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    with temporary_settings(
        spark, {BROADCAST_LIMIT_SETTING: "4096", MIN_SLICE_ROWS_SETTING: "5"}
    ):
        yield RawFolder(spark, folder)


@pytest.fixture
def written(warehouse, monkeypatch):
    """Capture the DataFrame most recently written to each table."""
    dfs_by_table = {}
    original_write = warehouse._write

    def capture_and_write(table, rows):
        dfs_by_table[table] = rows
        return original_write(table, rows)

    monkeypatch.setattr(warehouse, "_write", capture_and_write)
    return dfs_by_table


def test_orphan_check_against_large_dimension_does_not_shuffle_events(spark, raw):
    validated_df = FleetPreview(spark, raw.folder).checked_events()
    assert count_shuffled_rows(validated_df, "notes") == 0
    orphans_df = validated_df.filter("rule_broken = 'orphan_component_reference'")
    assert collect_sorted_tuples(orphans_df, "event_id", "component_id") == [
        ("E3", "gone"),
        ("E4", None),
    ]


def test_csv_read_with_enough_parallelism_is_not_shuffled(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    for file_index in range(n_cores):
        records = "".join(f"E{file_index}-{n},{'x' * 1000}\n" for n in range(300))
        (tmp_path / f"{file_index}.csv").write_text(f"event_id,notes\n{records}")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(10 * n_cores)}):
        df = read_extract(spark.read, str(tmp_path), ("event_id", "notes"))
        assert count_shuffled_rows(df, "notes") == 0
        assert (
            len(set(collect_sorted_tuples(df, "event_id")))
            == df.count()
            == 300 * n_cores
        )


def test_read_shuffles_only_events_that_may_be_superseded(
    spark, raw, warehouse, capsys
):
    warehouse.replace(
        tables.FACT_EVENTS, FleetPreview(spark, raw.folder).events(), "first"
    )
    updates_df = (
        warehouse.events()
        .filter("event_id LIKE 'E%00'")
        .replace("Closed", "Open", "status")
    )
    warehouse.replace(tables.FACT_EVENTS, updates_df, "second")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(warehouse.events(), "notes") < N_EVENTS / 20
    assert collect_sorted_tuples(warehouse.events("event_id", "status")) == sorted(
        (f"E{n}", "Open" if n and n % 100 == 0 else "Closed") for n in range(N_EVENTS)
    )
    warehouse.events("opened_at", "status").filter("status = 'Open'").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "notes" not in plan and plan.count("EqualTo(status,Open)") == 2


def test_unquoted_csv_records_are_checkpointed_without_parsed_cells(
    spark, tmp_path, monkeypatch
):
    checkpointed_dfs = []
    monkeypatch.setattr(
        extracts,
        "materialize",
        lambda df: checkpointed_dfs.append(df) or materialize(df),
    )
    records = [
        "event_id,notes,batch_id",
        "E1, a ,b",
        'E2,"c,""d""",b',
        "E3,,",
        "E4,e,b,f",
        "E5",
    ]
    (tmp_path / "updates.csv").write_text("\r\n".join(records))
    parsed_df = read_extract(
        spark.read, str(tmp_path), ("event_id", "notes", "batch_id")
    )
    assert collect_sorted_tuples(
        checkpointed_dfs[0].filter("cells IS NOT NULL"), "record_text"
    ) == [(records[2],)]
    assert collect_sorted_tuples(parsed_df) == [
        ("E1", " a ", "b", None),
        ("E2", 'c,"d"', "b", None),
        ("E3", None, None, None),
        ("E4", "e", "b", "E4,e,b,f"),
        ("E5", None, "b", "E5"),
    ]

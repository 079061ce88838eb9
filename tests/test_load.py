"""Tests for the load job: file formats, audit trail and idempotent reruns."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from hangarworks.ingest.flights import validate_flights
from hangarworks.ingest.inventory import validate_inventory
from hangarworks.jobs.load import load_warehouse
from hangarworks.jobs.replay import replay_quarantined_events
from hangarworks.operators.frames import create_literal_df
from hangarworks.operators.rules import filter_accepted
from hangarworks.plans.loading import quarantine_log
from hangarworks.reports import quality
from hangarworks.sources import extracts, flight_files, stock_lines, tables
from hangarworks.sources.raw import SOURCE_FILES, RawFolder
from hangarworks.sources.warehouse import Warehouse
from tests.fleets import (
    aircraft,
    component,
    make_event,
    make_flight_file,
    read_landed_rows,
    make_stock_line,
    write_csv,
    write_malformed_events,
    write_fleet,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def loaded(spark, odd_data, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    load_warehouse(RawFolder(spark, odd_data), warehouse)
    return warehouse


def snapshot_loaded_tables(warehouse):
    return {
        table.name: Counter(warehouse.read(table).collect())
        for table in tables.LOADED_TABLES
    }


def test_native_files_and_landed_parquet_load_identically(
    spark, odd_data, loaded, warehouse, tmp_path
):
    for name in ("raw_aircraft", "raw_components", "raw_events"):
        write_csv(tmp_path / SOURCE_FILES[name], read_landed_rows(odd_data, name))
    for name in ("bases", "base_aliases"):
        pq.write_table(
            pq.read_table(f"{odd_data}/{name}.parquet"), tmp_path / f"{name}.parquet"
        )
    (tmp_path / "flights.json").mkdir()
    for row in read_landed_rows(odd_data, "raw_flight_files"):
        (tmp_path / "flights.json" / row["file_name"]).write_text(
            row["json_text"], "utf-8"
        )
    lines = (row["line_text"] for row in read_landed_rows(odd_data, "raw_inventory"))
    (tmp_path / "inventory.dat").write_text("\n".join(lines), "utf-8")
    load_warehouse(RawFolder(spark, tmp_path), warehouse)
    assert snapshot_loaded_tables(warehouse) == snapshot_loaded_tables(loaded)


def test_missing_lookups_fall_back_to_default_bases(spark, warehouse, tmp_path):
    write_csv(
        tmp_path / "aircraft.csv", [aircraft(base_code="JAX")], encoding="utf-8-sig"
    )
    write_csv(tmp_path / "components.csv", [component()])
    write_csv(
        tmp_path / "events.csv",
        [make_event(base_code="WHIDBEY ISL "), make_event("E2")],
    )
    load_warehouse(
        RawFolder(spark, tmp_path),
        warehouse,
        sources=["aircraft", "components", "events"],
    )
    assert collect_sorted_tuples(warehouse.events("event_id", "base_code")) == [
        ("E1", "WHIDBEY")
    ]
    assert warehouse.bases().count() == 6


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "aircraft.csv").mkdir()
    layouts = (
        dict(reversed(aircraft("T1").items())),
        {"desk": "ops", **aircraft("T2"), "remark": 'a, "b"'},
        {"model": "Swift", "aircraft_tail": "T3"},
    )
    for file_index, row in enumerate(layouts):
        write_csv(tmp_path / "aircraft.csv" / f"{file_index}.csv", [row])
    (tmp_path / "aircraft.csv" / "empty.csv").touch()
    assert collect_sorted_tuples(RawFolder(spark, tmp_path).aircraft()) == [
        (*aircraft("T1").values(), None),
        (*aircraft("T2").values(), None),
        ("T3", None, "Swift", None, None, None),
    ]


def test_malformed_csv_records_are_quarantined_with_raw_text(
    spark, warehouse, tmp_path
):
    reader = RawFolder(spark, write_fleet(tmp_path / "raw"))
    (tmp_path / "raw/raw_events.parquet").unlink()
    malformed_records = write_malformed_events(tmp_path / "raw/events.csv")
    load_warehouse(reader, warehouse, sources=["aircraft", "components", "events"])
    assert replay_quarantined_events(warehouse, reader.base_aliases()) == 0
    assert collect_sorted_tuples(warehouse.events("event_id", "status")) == [
        (f"E{n}", "Closed") for n in (1, 2, 5)
    ]
    rejects = collect_sorted_tuples(
        warehouse.read(tables.QUARANTINE), "rule_broken", "raw_row_json"
    )
    assert {rule for rule, _ in rejects} == {"malformed_csv"}
    assert (
        sorted(json.loads(raw_json)["record_text"] for _, raw_json in rejects)
        == malformed_records
    )
    funnel = quality.funnel(warehouse).filter(
        "stage = 'validate' AND table_name LIKE '%events'"
    )
    assert collect_sorted_tuples(funnel, "rows_in", "rows_out") == [(7, 3)]


def test_skewed_csv_files_are_repartitioned(spark, tmp_path):
    (tmp_path / "events.csv").mkdir()
    for file_index, n_rows in enumerate([20_000, *[1] * 20]):
        rows = [
            make_event(f"E{file_index}.{n}", notes=f'"{n}",\n') for n in range(n_rows)
        ]
        write_csv(tmp_path / "events.csv" / f"{file_index}.csv", rows)
    valid_df = (
        RawFolder(spark, tmp_path)
        .events()
        .filter(f"{extracts.CORRUPT_RECORD_COLUMN} IS NULL")
    )
    partition_sizes = Counter(
        collect_sorted_tuples(valid_df, "spark_partition_id()")
    ).values()
    assert sum(partition_sizes) == 20_020 and max(partition_sizes) < 4000


def test_oversized_flight_array_raises_but_json_lines_load(
    spark, loaded, tmp_path, monkeypatch
):
    (tmp_path / "flights.json").write_text(
        json_text := make_flight_file("", ("T1", 0, 2.5))[1]
    )
    monkeypatch.setattr(flight_files, "MAX_ARRAY_BYTES", 20)
    with pytest.raises(Exception, match="flights.json is too large"):
        RawFolder(spark, tmp_path).flight_files().collect()
    (tmp_path / "flights.jsonl").write_text(f"{json_text[1:-1]}\n\n{json_text[1:9]}\n")
    validated_df = validate_flights(RawFolder(spark, tmp_path).flight_files(), loaded)
    assert collect_sorted_tuples(validated_df, "flight_hours", "rule_broken") == [
        (2.5, None),
        (None, "malformed_json"),
    ]


def test_fact_ids_are_unique_across_batches(spark, odd_data, warehouse):
    for batch_id in ("a", "b"):
        sources = ["aircraft", "flights", "inventory"]
        load_warehouse(RawFolder(spark, odd_data), warehouse, batch_id, sources)
    for table in (tables.FACT_FLIGHT_HOURS, tables.FACT_INVENTORY):
        ids = collect_sorted_tuples(warehouse.read(table, stamps=True), "id")
        assert len(set(ids)) == len(ids) > 100


def test_crlf_csv_supports_column_pruning(spark, tmp_path):
    header = ",".join(extracts.COMPONENT_FIELDS)
    (tmp_path / "components.csv").write_bytes(
        f'{header}\r\nC1,T1,"a\r\nb",NA\r\nC2\r\n'.encode()
    )
    df = RawFolder(spark, tmp_path).components()
    assert df.count() == 2
    assert collect_sorted_tuples(df, "aircraft_tail", "install_date") == [
        ("T1", None),
        (None, None),
    ]


def test_missing_source_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="events.csv"):
        RawFolder(spark, tmp_path).events()


def test_quarantined_rows_preserve_raw_content(odd_data, loaded):
    rejects_by_source = {}
    for row in loaded.read(tables.QUARANTINE).collect():
        assert row.detail
        rejects_by_source.setdefault(row.source_table, []).append(
            json.loads(row.raw_row_json)
        )
    assert (
        make_event("H3", hours_since_overhaul="-0.1", notes=None)
        in rejects_by_source["events"]
    )
    assert dict.fromkeys(extracts.AIRCRAFT_FIELDS) in rejects_by_source["aircraft"]
    assert dict.fromkeys(flight_files.RECORD_FIELDS) in rejects_by_source["flights"]
    assert {
        "aircraft_tail": "T1",
        "month_start": [],
        "flight_hours": 1,
    } in rejects_by_source["flights"]
    files_by_name = {
        row["file_name"]: row for row in read_landed_rows(odd_data, "raw_flight_files")
    }
    assert files_by_name["cut.json"] in rejects_by_source["flights"]
    assert all(
        set(record) >= set(stock_lines.FIELD_WIDTHS)
        for record in rejects_by_source["inventory"]
    )


@pytest.mark.parametrize(
    "table", [tables.QUARANTINE, tables.QUALITY_METRICS], ids=lambda t: t.name
)
def test_audit_rows_have_unique_ids_and_utc_timestamps(loaded, table):
    ids, timestamps = zip(
        *collect_sorted_tuples(loaded.read(table, stamps=True), *table.stamps)
    )
    assert len(set(ids)) == len(ids)
    assert abs(datetime.now(UTC) - timestamps[0].replace(tzinfo=UTC)) < timedelta(
        minutes=30
    )


def test_rerun_completes_failed_load_and_is_idempotent(
    spark, odd_data, loaded, warehouse, monkeypatch
):
    original_replace = Warehouse.replace

    def fail_on_events_write(self, table, rows, *load_args):
        if table is tables.FACT_EVENTS:
            rows = rows.filter("assert_true(event_id != 'E9') IS NULL")
        return original_replace(self, table, rows, *load_args)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="E9"):
        patch.setattr(Warehouse, "replace", fail_on_events_write)
        load_warehouse(RawFolder(spark, odd_data), warehouse)
    expected = snapshot_loaded_tables(loaded)
    partial_snapshot = snapshot_loaded_tables(warehouse)
    assert (
        partial_snapshot["dim_component"]
        and not partial_snapshot["fact_maintenance_events"]
    )
    assert all(
        not rows or rows == expected[name] for name, rows in partial_snapshot.items()
    )
    for _ in range(2):
        load_warehouse(RawFolder(spark, odd_data), warehouse)
        assert snapshot_loaded_tables(warehouse) == expected


def test_reload_overwrites_only_the_given_batch_and_sources(spark, warehouse, tmp_path):
    def load_batch(folder_name, batch_id, sources, **rows_by_table):
        load_warehouse(
            RawFolder(spark, write_fleet(tmp_path / folder_name, **rows_by_table)),
            warehouse,
            batch_id,
            sources,
        )

    sources = ["aircraft", "components", "events", "inventory"]
    updated_event = make_event(
        opened_at="2024-03-07 00:00:00", record_loaded_at="2024-04-01 00:00:00"
    )
    load_batch(
        "first",
        "a",
        sources,
        raw_events=[make_event(), make_event(None)],
        raw_inventory=["?"],
    )
    load_batch(
        "second",
        "b",
        sources,
        raw_events=[updated_event, make_event("E2")],
        raw_inventory=["?"],
    )
    load_batch("mended", "a", ["inventory"], raw_inventory=[make_stock_line()])
    assert collect_sorted_tuples(
        warehouse.events("event_id", "component_class", "batch_id")
    ) == [
        ("E1", "actuator", "b"),
        ("E2", "actuator", "b"),
    ]
    rejects = collect_sorted_tuples(
        warehouse.read(tables.QUARANTINE), "batch_id", "source_table"
    )
    assert rejects == [("a", "events"), ("b", "inventory")]
    assert warehouse.read(tables.DIM_DATE).count() == 3
    assert quality.funnel(warehouse).count() == 14


def test_dimension_keeps_latest_batch_regardless_of_load_order(
    spark, warehouse, tmp_path
):
    for batch_id, base_code in (("2025-02", "ELV"), ("2025-01", "NTH")):
        folder = write_fleet(
            tmp_path / batch_id, raw_aircraft=[aircraft(base_code=base_code)]
        )
        load_warehouse(RawFolder(spark, folder), warehouse, batch_id, ["aircraft"])
    assert collect_sorted_tuples(
        warehouse.aircraft(), "aircraft_tail", "base_code"
    ) == [("T1", "ELV")]


def test_empty_warehouse_reports_quality_metrics(warehouse):
    metrics = {
        name: value for _, name, value in quality.quality_figures(warehouse).collect()
    }
    expected_totals = {"quarantined_rows": 0, "loaded_events": 0, "reject_rate": 0}
    assert metrics == expected_totals | dict.fromkeys(quality.OPTIONAL_EVENT_FIELDS)


def test_flight_export_limits_records_per_file_and_round_trips(spark, loaded, tmp_path):
    for records_per_file in (3, 10):
        flight_files.write_flight_files(
            loaded.flight_hours(), str(tmp_path), records_per_file
        )
    assert (
        max(len(json.loads(path.read_text())) for path in tmp_path.glob("part-*")) == 10
    )
    validated_df = validate_flights(
        flight_files.read_flight_files(spark.read, str(tmp_path)), loaded
    )
    reloaded_rows = collect_sorted_tuples(
        validated_df, *tables.FACT_FLIGHT_HOURS.columns, "rule_broken"
    )
    assert reloaded_rows == [
        (*row, None) for row in collect_sorted_tuples(loaded.flight_hours())
    ]


def test_stock_line_export_round_trips(spark, odd_data, loaded, tmp_path):
    stock_lines.write_stock_lines(loaded.inventory(), str(tmp_path))
    lines = stock_lines.read_stock_lines(spark.read, str(tmp_path))
    reloaded_df = filter_accepted(
        validate_inventory(lines, RawFolder(spark, odd_data).base_aliases())
    )
    assert collect_sorted_tuples(reloaded_df) == collect_sorted_tuples(
        loaded.inventory()
    )


def test_export_does_not_overwrite_unrelated_files(loaded, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        stock_lines.write_stock_lines(loaded.inventory(), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_duplicate_json_key_uses_last_value(spark):
    json_text = '[{"aircraft_tail": "T0", "aircraft_tail": "T1", "month_start": 5}, 7]'
    schema = {"file_name": "string", "json_text": "string"}
    records = flight_files.parse_flight_records(
        create_literal_df(spark, schema, [{"json_text": json_text}])
    )
    assert collect_sorted_tuples(
        records, "record_number", *flight_files.RECORD_FIELDS
    ) == [
        (1, "T1", 5, None),
        (2, None, None, None),
    ]

"""Tests that streaming results match batch results regardless of arrival order or failures."""

import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from hangarworks.plans.scratch import create_seeded_warehouse
from hangarworks.session import temporary_settings
from hangarworks.sources import tables
from hangarworks.sources.raw import RawFolder
from hangarworks.sources.warehouse import Warehouse
from hangarworks.streaming import counts, events, inventory
from hangarworks.streaming.inbox import Inbox
from hangarworks.streaming.schedule import Schedule
from tests.fleets import (
    make_event,
    read_landed_rows,
    write_csv,
    write_malformed_events,
    write_table,
)
from tests.support import (
    STATEMENTS,
    assert_matches_arrow_table,
    get_expected_result,
    run_sql,
    collect_sorted_tuples,
)


class FaultInjectingFeed:
    """Streams a table's rows in two halves, injecting one failure partway through the second."""

    def __init__(self, spark, data_dir, work_dir, monkeypatch):
        self.data = data_dir
        self.folder = work_dir / "inbox"
        self.monkeypatch = monkeypatch
        self.folder.mkdir()
        self.inbox = Inbox(spark, str(self.folder))
        self.schedule = Schedule(str(work_dir / "progress"))
        self.aliases = RawFolder(spark, data_dir).base_aliases()

    def run(self, source, write_rows, start, failing_after):
        rows = read_landed_rows(self.data, source)
        random.Random(5).shuffle(rows)
        write_rows(self.folder / "first", rows[::2])
        start().awaitTermination()
        write_rows(self.folder / "second", rows[1::2])
        original_replace_loads = Warehouse.replace_loads

        def fail_after_writing(warehouse, table, *args):
            n_rows = original_replace_loads(warehouse, table, *args)
            streaming_query_id = warehouse.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if streaming_query_id and table is failing_after:
                raise OSError("connection lost")
            return n_rows

        with self.monkeypatch.context() as patch:
            patch.setattr(Warehouse, "replace_loads", fail_after_writing)
            with pytest.raises(StreamingQueryException, match="connection lost"):
                start().awaitTermination()
        start().awaitTermination()

    def check(self, df, statement_name, select_sql="SELECT * FROM result"):
        sql = f"WITH result AS ({STATEMENTS.text(statement_name)}) {select_sql}"
        assert_matches_arrow_table(df, run_sql(self.data, sql))


@pytest.fixture
def feed(spark, odd_data, tmp_path, monkeypatch):
    return FaultInjectingFeed(spark, odd_data, tmp_path, monkeypatch)


def write_lines(path, rows):
    path.write_text("".join(f"{row['line_text']}\n" for row in rows), "utf-8")


def write_flight_files(path, rows):
    for row in rows:
        Path(path.parent, row["file_name"]).write_text(row["json_text"], "utf-8")


def count_quarantined_by_rule(warehouse):
    return Counter(
        rule
        for (rule,) in collect_sorted_tuples(
            warehouse.read(tables.QUARANTINE), "rule_broken"
        )
    )


def test_stream_auto_compacts_micro_batches(spark, odd_data, feed, monkeypatch):
    monkeypatch.setattr("hangarworks.sources.warehouse.GATHER_EVERY", 4)
    warehouse = create_seeded_warehouse(spark, odd_data, events=False)
    for n in range(4):
        write_csv(
            feed.folder / f"file{n}",
            [make_event(f"E{n}"), make_event(f"B{n}", status="Lost")],
        )
    event_stream = Inbox(spark, str(feed.folder), files_per_piece=1).events()
    events.merge_events(
        event_stream, warehouse, feed.aliases, feed.schedule
    ).awaitTermination()
    for table in (tables.FACT_EVENTS, tables.QUARANTINE, tables.QUALITY_METRICS):
        assert len(warehouse.loads(table, "streamed")) == 2
    assert collect_sorted_tuples(warehouse.events("event_id")) == [
        (f"E{n}",) for n in range(4)
    ]
    assert collect_sorted_tuples(warehouse.read(tables.QUARANTINE), "record_key") == [
        (f"B{n}",) for n in range(4)
    ]


def test_malformed_and_stale_records_leave_fact_table_unchanged(spark, odd_data, feed):
    warehouse = create_seeded_warehouse(spark, odd_data, events=False)

    def process_available_files():
        event_stream = feed.inbox.events()
        events.merge_events(
            event_stream, warehouse, feed.aliases, feed.schedule
        ).awaitTermination()

    malformed_records = write_malformed_events(feed.folder)
    process_available_files()
    stale_timestamp = "2020-01-01 00:00:00"
    write_csv(
        feed.folder / "late",
        [make_event("E2", opened_at=stale_timestamp, record_loaded_at=stale_timestamp)],
    )
    process_available_files()
    assert collect_sorted_tuples(warehouse.events("event_id", "status")) == [
        (f"E{n}", "Closed") for n in (1, 2, 5)
    ]
    quarantined_rows = warehouse.read(tables.QUARANTINE).collect()
    assert (
        sorted(json.loads(row.raw_row_json)["record_text"] for row in quarantined_rows)
        == malformed_records
    )
    assert collect_sorted_tuples(warehouse.read(tables.DIM_DATE), "date_id") == [
        (20240309,)
    ]


def test_count_outcomes_spreads_hot_key_across_partitions(
    spark, odd_data, feed, as_if_large, monkeypatch
):
    warehouse = create_seeded_warehouse(spark, odd_data, events=False)
    rows = [
        make_event(f"E{n}", component_id="C1" if n % 3 == 0 else f"X{n}")
        for n in range(19_200)
    ]
    for n in range(64):
        write_table(feed.folder / f"{n}.parquet", "raw_events", rows[n::64])
    partition_sizes = Counter()
    original_check = counts.check_piece

    def check_and_record_partition_sizes(*args):
        checked_df = original_check(*args)
        partition_sizes.update(
            partition_id
            for partition_id, _ in collect_sorted_tuples(
                checked_df, "spark_partition_id()", "rule_broken"
            )
        )
        return checked_df

    monkeypatch.setattr(counts, "check_piece", check_and_record_partition_sizes)
    cluster_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.files.minPartitionNum": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    event_stream = Inbox(spark, str(feed.folder), landed=True).events()
    schedule = Schedule(feed.schedule.checkpoint_folder, state_partitions=2)
    with temporary_settings(spark, cluster_settings):
        counts.count_outcomes(
            event_stream, warehouse, feed.aliases, schedule
        ).awaitTermination()
    assert (
        len(partition_sizes) == 64 and max(partition_sizes.values()) < 2 * 19_200 / 64
    )
    assert collect_sorted_tuples(warehouse.read(counts.OUTCOME_COUNTS), "n_rows") == [
        (6400,),
        (12_800,),
    ]
    assert not spark.streams.active


def test_same_date_stock_lines_are_summed_across_micro_batches(
    odd_data, warehouse, feed
):
    feed.run(
        "raw_inventory",
        write_lines,
        lambda: inventory.track_stock_levels(
            feed.inbox.stock_lines(), warehouse, feed.aliases, feed.schedule
        ),
        failing_after=inventory.STOCK_LEVELS,
    )
    feed.check(warehouse.read(inventory.STOCK_LEVELS), "latest_stock")
    expected_rules = get_expected_result(odd_data, "inventory_rejects")[
        "rule_broken"
    ].to_pylist()
    assert count_quarantined_by_rule(warehouse) == Counter(expected_rules)

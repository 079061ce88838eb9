"""Tests for physical plan properties that affect performance at scale but not results."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hangarworks.ingest.preview import FleetPreview
from hangarworks.jobs.merge import merge_event_updates
from hangarworks.operators import lookup
from hangarworks.plans.scratch import create_seeded_warehouse
from hangarworks.reports import quality, workload
from hangarworks.session import temporary_settings
from hangarworks.sources.raw import RawFolder
from tests.support import get_executed_plan

# The JVM does not JIT-compile methods with more bytecode than this, so they run several times slower.
MAX_JIT_METHOD_BYTES = 8000


def capture_explain_output(df, capsys, mode):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("large", [False, True])
def test_event_projection_prunes_unused_columns(
    spark, odd_data, capsys, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    plan = capture_explain_output(
        FleetPreview(spark, odd_data).events("opened_at"), capsys, "formatted"
    )
    columns_read = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert "record_loaded_at" in columns_read
    assert "notes" not in columns_read and "staffing_level" not in columns_read


def test_validation_codegen_stays_below_jit_limit(spark, odd_data, capsys):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = capture_explain_output(
            FleetPreview(spark, odd_data).checked_events(), capsys, "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_JIT_METHOD_BYTES
    )


def test_star_query_shuffles_only_for_aggregation(spark, odd_data):
    plan = get_executed_plan(
        workload.monthly_summary(create_seeded_warehouse(spark, odd_data))
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_read_after_large_merge_prunes_columns_and_pushes_down_filters(
    spark, odd_data, as_if_large, capsys
):
    raw = RawFolder(spark, odd_data)
    warehouse = create_seeded_warehouse(spark, odd_data)
    merge_event_updates(warehouse, raw.event_updates(), raw.base_aliases())
    open_events_df = warehouse.events("opened_at", "status").filter("status = 'Open'")
    plan = capture_explain_output(open_events_df, capsys, "formatted")
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "event_id:string,status:string,opened_at:timestamp_ntz",
        "event_id:string,load_id:string",
    ]
    assert "EqualTo(status,Open)" in plan
    for path in Path(warehouse.folder).glob(
        "fact_maintenance_events/rows/*/*/*.parquet"
    ):
        opened_at_values = (
            pq.ParquetFile(path).read(["opened_at"])["opened_at"].to_pylist()
        )
        assert opened_at_values == sorted(opened_at_values)


def test_unmatched_keys_are_filtered_before_shuffle(spark, as_if_large):
    matched_df = lookup.filter_by_keys(
        spark.range(200_000), spark.range(0, 200_000, 100)
    )
    assert matched_df.count() == 2000
    assert re.search(
        r"Exchange hashpartitioning.*\n.*BroadcastHashJoin",
        get_executed_plan(matched_df),
    )


def test_reports_detect_hot_keys_without_materializing_events(
    spark, odd_data, request, monkeypatch
):
    warehouse = create_seeded_warehouse(spark, odd_data)
    request.getfixturevalue("as_if_large")
    materialized_columns = []
    monkeypatch.setattr(
        lookup, "materialize", lambda df: materialized_columns.extend(df.columns) or df
    )
    quality.contradictions(warehouse)
    workload.monthly_summary(warehouse)
    workload.get_events_with_home_base(warehouse, RawFolder(spark, odd_data).bases())
    assert materialized_columns and "aircraft_tail" not in materialized_columns

"""Tests that loads are replaced atomically and keyed tables return one row per key."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from hangarworks.operators.frames import create_literal_df
from hangarworks.session import run_concurrently
from hangarworks.sources import files
from hangarworks.sources.tables import Table
from hangarworks.sources.warehouse import ConcurrentModificationError, Warehouse
from tests.support import get_executed_plan, collect_sorted_tuples

COLUMNS = {"name": "string", "n": "int", "batch_id": "string"}
UNKEYED_TABLE = Table("plain", COLUMNS)
KEYED_TABLE = Table("keyed", COLUMNS, key="name", precedence=("n",))


def make_batch_df(warehouse, batch_id, **values):
    rows = ({"name": name, "n": n, "batch_id": batch_id} for name, n in values.items())
    return create_literal_df(warehouse.spark, COLUMNS, rows)


def store(warehouse, table, batch_id, **values):
    return warehouse.replace(
        table, make_batch_df(warehouse, batch_id, **values), batch_id
    )


def fail(*_):
    raise OSError("storage unavailable")


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    assert warehouse.read(KEYED_TABLE).dtypes == list(COLUMNS.items())
    assert warehouse.read(KEYED_TABLE).collect() == []


@pytest.mark.parametrize("load", ["2024", "", "..", "a/b=c%2F *~+ é'"])
def test_replace_overwrites_or_clears_only_target_load(warehouse, load):
    store(warehouse, UNKEYED_TABLE, "other", a=1)
    assert store(warehouse, UNKEYED_TABLE, load, a=2, b=3) == 2
    store(warehouse, UNKEYED_TABLE, load, c=4)
    assert collect_sorted_tuples(warehouse.read(UNKEYED_TABLE)) == [
        ("a", 1, "other"),
        ("c", 4, load),
    ]
    assert collect_sorted_tuples(
        warehouse.stored_rows(UNKEYED_TABLE, load), "name", "load_id"
    ) == [("c", load)]
    assert store(warehouse, UNKEYED_TABLE, load) == 0
    assert collect_sorted_tuples(warehouse.read(UNKEYED_TABLE)) == [("a", 1, "other")]
    assert list(warehouse.loads(UNKEYED_TABLE)) == ["other"]


def test_failed_write_preserves_previous_load(spark, warehouse):
    store(warehouse, UNKEYED_TABLE, "x", a=1)
    failing_df = spark.range(0, 400, 1, 40).selectExpr(
        "string(id) AS name",
        "IF(id = 399, raise_error('disk full'), 2) AS n",
        "'x' AS batch_id",
    )
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.replace(UNKEYED_TABLE, failing_df, "x")
    assert collect_sorted_tuples(warehouse.read(UNKEYED_TABLE)) == [("a", 1, "x")]


@pytest.mark.parametrize("large", [False, True])
def test_read_deduplicates_keys_across_loads_by_precedence(warehouse, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    store(warehouse, KEYED_TABLE, "history", a=5, b=5, c=5, untouched=5)
    store(warehouse, KEYED_TABLE, "week 1", a=6, b=4, d=1)
    store(warehouse, KEYED_TABLE, "week 2", c=5, d=0)
    current_df = warehouse.read(KEYED_TABLE)
    plan = get_executed_plan(current_df)
    assert "LeftAnti" in plan and "Aggregate" not in plan
    assert collect_sorted_tuples(current_df) == [
        ("a", 6, "week 1"),
        ("b", 5, "history"),
        ("c", 5, "week 2"),
        ("d", 1, "week 1"),
        ("untouched", 5, "history"),
    ]


@pytest.mark.parametrize("large", [False, True])
def test_precedence_ties_are_broken_by_remaining_columns(warehouse, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    table = Table("tied", COLUMNS, key="name", precedence=("n DIV 10",))
    store(warehouse, table, "1", a=12, b=11, c=11, d=None)
    store(warehouse, table, "2", a=11, b=12, c=11, d=None)
    assert collect_sorted_tuples(warehouse.read(table), "batch_id") == [
        ("1",),
        ("2",),
        ("2",),
        ("2",),
    ]
    assert collect_sorted_tuples(warehouse.read(table), "name", "n")[:2] == [
        ("a", 12),
        ("b", 12),
    ]


@pytest.mark.parametrize("compacted", [False, True])
def test_replacing_batch_restores_superseded_rows(warehouse, compacted):
    store(warehouse, KEYED_TABLE, "history", a=1, b=1)
    warehouse.add(KEYED_TABLE, make_batch_df(warehouse, "week", a=2), "piece 1")
    warehouse.add(KEYED_TABLE, make_batch_df(warehouse, "week", a=3, c=2), "piece 2")
    warehouse.add(KEYED_TABLE, make_batch_df(warehouse, "history", c=1), "piece 3")
    if compacted:
        warehouse.compact(KEYED_TABLE)
        assert len(warehouse.loads(KEYED_TABLE, "week")) == 1
    assert collect_sorted_tuples(warehouse.read(KEYED_TABLE), "name", "n") == [
        ("a", 3),
        ("b", 1),
        ("c", 2),
    ]
    store(warehouse, KEYED_TABLE, "week")
    assert collect_sorted_tuples(warehouse.read(KEYED_TABLE), "name", "n") == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]
    store(warehouse, KEYED_TABLE, "history", z=1)
    assert collect_sorted_tuples(warehouse.read(KEYED_TABLE)) == [("z", 1, "history")]


def test_failed_commit_preserves_existing_rows(warehouse, monkeypatch):
    store(warehouse, KEYED_TABLE, "history", a=1, b=1)
    warehouse.add(KEYED_TABLE, make_batch_df(warehouse, "week", a=2), "piece")
    with monkeypatch.context() as patch:
        patch.setattr(files, "publish_text", fail)
        for operation in (
            lambda: store(warehouse, KEYED_TABLE, "history"),
            lambda: warehouse.compact(KEYED_TABLE),
        ):
            with pytest.raises(OSError):
                operation()
    for path in map(Path, warehouse.leftovers()):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert collect_sorted_tuples(warehouse.read(KEYED_TABLE)) == [
        ("a", 2, "week"),
        ("b", 1, "history"),
    ]
    assert len(list(Path(warehouse.folder).glob("keyed/rows/*"))) == 2


def test_concurrent_writes_to_different_loads_are_all_preserved(spark, warehouse):
    def make_writer(n):
        return lambda: store(
            Warehouse(spark, warehouse.folder), KEYED_TABLE, f"load {n}", a=n
        )

    run_concurrently(spark, *map(make_writer, range(4)))
    assert len(warehouse.loads(KEYED_TABLE)) == 4
    assert collect_sorted_tuples(warehouse.read(KEYED_TABLE)) == [("a", 3, "load 3")]


def test_cleanup_deletes_only_replaced_files_written_by_current_run(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("hangarworks.sources.warehouse.GRACE_SECONDS", 0)
    store(Warehouse(spark, warehouse.folder), UNKEYED_TABLE, "x", earlier_run=1)
    store(warehouse, UNKEYED_TABLE, "x", replaced=1)
    store(warehouse, UNKEYED_TABLE, "x", current=1)
    on_disk_df = spark.read.parquet(f"{warehouse.folder}/plain/rows")
    assert collect_sorted_tuples(on_disk_df, "name") == [("current",), ("earlier_run",)]


def test_read_makes_two_filesystem_calls_regardless_of_load_count(
    warehouse, monkeypatch
):
    for n in range(4):
        store(warehouse, UNKEYED_TABLE, f"piece {n}", a=n)
    calls, original_locate = [], files._locate
    monkeypatch.setattr(
        files, "_locate", lambda *args: calls.append(args) or original_locate(*args)
    )
    assert warehouse.read(UNKEYED_TABLE).count() == 4 and len(calls) == 2


def test_micro_batch_retry_after_compaction_is_idempotent(warehouse):
    for n in range(4):
        warehouse.add(
            UNKEYED_TABLE, make_batch_df(warehouse, "week", a=n), f"stream #{n}"
        )
    warehouse.compact(UNKEYED_TABLE)
    warehouse.add(UNKEYED_TABLE, make_batch_df(warehouse, "week", a=3), "stream #3")
    assert len(warehouse.loads(UNKEYED_TABLE)) == 2
    assert collect_sorted_tuples(warehouse.read(UNKEYED_TABLE), "n") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("table", [UNKEYED_TABLE, KEYED_TABLE], ids=["plain", "keyed"])
def test_auto_compaction_handles_retried_micro_batch(warehouse, monkeypatch, table):
    monkeypatch.setattr("hangarworks.sources.warehouse.GATHER_EVERY", 3)
    for n in (0, 1, 2, 2, 3, 4, 5):
        warehouse.add(table, make_batch_df(warehouse, "week", a=n), f"stream #{n}")
        warehouse.gather_if_due(table, f"stream #{n}")
    assert len(warehouse.loads(table)) == 2
    assert collect_sorted_tuples(warehouse.read(table), "n") == [
        (n,) for n in ([5] if table.key else range(6))
    ]


def test_compaction_skips_latest_micro_batch_after_earlier_one_is_rewritten(warehouse):
    for n in (9, 10, 9):
        warehouse.add(
            UNKEYED_TABLE, make_batch_df(warehouse, "week", a=n), f"stream #{n}"
        )
    warehouse.compact(UNKEYED_TABLE)
    warehouse.add(UNKEYED_TABLE, make_batch_df(warehouse, "week", a=10), "stream #10")
    assert collect_sorted_tuples(
        warehouse.read(UNKEYED_TABLE), "n"
    ) == collect_sorted_tuples(make_batch_df(warehouse, "week", a=9, b=10), "n")


def test_auto_compaction_skips_large_micro_batches(warehouse, monkeypatch):
    monkeypatch.setattr("hangarworks.sources.warehouse.SMALL_LOAD_BYTES", 1)
    for n in (13, 14, 15):
        warehouse.add(
            UNKEYED_TABLE, make_batch_df(warehouse, "week", a=n), f"stream #{n}"
        )
    loads_before = warehouse.loads(UNKEYED_TABLE)
    warehouse.gather_if_due(UNKEYED_TABLE, "stream #15")
    assert warehouse.loads(UNKEYED_TABLE) == loads_before


@pytest.mark.parametrize("reload_wins", [False, True])
def test_conflict_between_reload_and_compaction_rejects_second_commit(
    spark, warehouse, monkeypatch, reload_wins
):
    for n in (1, 2):
        warehouse.add(
            UNKEYED_TABLE, make_batch_df(warehouse, "week", old=n), f"part {n}"
        )
    jobs = [
        lambda writer: writer.compact(UNKEYED_TABLE),
        lambda writer: store(writer, UNKEYED_TABLE, "week", new=3),
    ]
    first_job, second_job = jobs[::-1] if reload_wins else jobs
    original_write = warehouse._write

    def write_after_concurrent_commit(*args):
        first_job(Warehouse(spark, warehouse.folder))
        return original_write(*args)

    monkeypatch.setattr(warehouse, "_write", write_after_concurrent_commit)
    with pytest.raises(ConcurrentModificationError):
        second_job(warehouse)
    assert collect_sorted_tuples(warehouse.read(UNKEYED_TABLE), "n") == (
        [(3,)] if reload_wins else [(1,), (2,)]
    )


def test_reading_one_load_skips_files_of_other_loads(warehouse, tmp_path):
    store(warehouse, UNKEYED_TABLE, "wanted", a=1)
    store(warehouse, UNKEYED_TABLE, "other", b=1)
    (path,) = tmp_path.glob("warehouse/plain/rows/*/load_id=other/*.parquet")
    path.write_text("made-up damage, which a reader of this file would trip over")
    assert collect_sorted_tuples(
        warehouse.stored_rows(UNKEYED_TABLE, "wanted"), "name"
    ) == [("a",)]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = files.create_scratch_folder(spark)
    second = files.create_scratch_folder(spark)
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_published_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "note.json")
    files.publish_text(spark, path, "één")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, path, "twee")
    assert files.read_text(spark, path) == "één"

"""End-to-end CLI tests, from raw data ingestion to the planners' queue."""

import json
import math
from types import SimpleNamespace

import pytest

from hangarworks.cli import main
from hangarworks.model.features import build_features
from hangarworks.model.store import ModelFolder
from hangarworks.sources.warehouse import Warehouse
from hangarworks.streaming.inventory import STOCK_LEVELS
from tests.fleets import make_stock_line
from tests.support import collect_sorted_tuples


def run(*args, **options):
    main([*args, *(f"--{name}={value}" for name, value in options.items())])


@pytest.fixture(scope="module")
def site(spark, small_data, tmp_path_factory):
    """Run one full refresh and return its directories and outputs."""
    root = tmp_path_factory.mktemp("site")
    folders = {"warehouse": root / "warehouse", "models": root / "models"}
    run("refresh", raw=small_data, output=root / "flagged", trees=10, **folders)
    return SimpleNamespace(
        folders=folders,
        flagged=spark.read.parquet(str(root / "flagged")),
        warehouse=Warehouse(spark, folders["warehouse"]),
        models=ModelFolder(spark, folders["models"]),
    )


def test_increasing_capacity_only_appends_to_queue(spark, site, tmp_path):
    run("score", **site.folders)
    run("queue", output=tmp_path / "default", **site.folders)
    run("queue", capacity=100, output=tmp_path / "all", **site.folders)
    default_queue, full_queue = (
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / name)))
        for name in ("default", "all")
    )
    assert len(full_queue) == site.warehouse.events().filter("status = 'Open'").count()
    assert default_queue == full_queue[: math.ceil(len(full_queue) / 10)]


def test_overview_cutoff_matches_queue_cutoff(spark, site, tmp_path):
    run("overview", capacity=25, output=tmp_path / "figures", **site.folders)
    run(
        "overview",
        "--distribution",
        capacity=25,
        output=tmp_path / "scores",
        **site.folders,
    )
    run("queue", "--per-base", capacity=25, output=tmp_path / "bases", **site.folders)
    (summary,), scores, per_base_queue = (
        sorted(spark.read.parquet(str(tmp_path / name)).collect())
        for name in ("figures", "scores", "bases")
    )
    last_flagged = scores[summary.n_flagged - 1]
    assert (summary.n_open, summary.n_flagged) == (
        len(scores),
        math.ceil(len(scores) / 4),
    )
    assert (
        last_flagged.flagged and last_flagged.risk_score == summary.lowest_flagged_score
    )
    assert len(per_base_queue) >= summary.n_flagged
    with pytest.raises(SystemExit, match="score command first"):
        run("overview", warehouse=tmp_path / "none", models=site.models.folder)


def test_model_command_prints_metadata(site, capsys):
    run("model", models=site.models.folder)
    assert json.loads(capsys.readouterr().out) == site.models.metadata()


def test_stream_command_processes_available_files_and_exits(
    odd_data, warehouse, tmp_path
):
    (tmp_path / "inbox").mkdir()
    folders = {"inbox": tmp_path / "inbox", "checkpoint": tmp_path / "progress"}
    for storeroom in ("north", "east", "west"):
        (tmp_path / "inbox" / storeroom).write_text(
            f"{make_stock_line()}\r\n{make_stock_line()[:53]}\r\n"
        )
        run("stream", "inventory", raw=odd_data, warehouse=warehouse.folder, **folders)
    assert collect_sorted_tuples(
        warehouse.read(STOCK_LEVELS), "n_lines", "qty_available"
    ) == [(6, 30)]


def test_score_command_exits_with_message_when_model_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="no model"):
        run("score", warehouse=tmp_path / "warehouse", models=tmp_path / "models")

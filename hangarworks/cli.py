"""Load fleet maintenance extracts, predict long repairs, and report on both."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from hangarworks.domain import DEFAULT_CAPACITY_PCT, FULL_HISTORY_BATCH
from hangarworks.jobs.feature_table import rebuild_feature_table, refresh_feature_table
from hangarworks.jobs.load import SOURCES, load_warehouse
from hangarworks.jobs.merge import merge_event_updates, rollback_batch
from hangarworks.jobs.refresh import refresh
from hangarworks.jobs.replay import replay_quarantined_events
from hangarworks.jobs.score import score_open_events
from hangarworks.jobs.train import train_risk_model
from hangarworks.model.boosted import DEFAULT_TREES
from hangarworks.model.drift import feature_drift
from hangarworks.model.features import build_features
from hangarworks.model.store import ModelFolder
from hangarworks.reports import flying, quality, queues, reliability, spares, workload
from hangarworks.reports.availability import monthly_availability
from hangarworks.reports.integrity import audit_integrity
from hangarworks.session import build_session
from hangarworks.sources import tables
from hangarworks.sources.flight_files import write_flight_files
from hangarworks.sources.raw import RawFolder
from hangarworks.sources.stock_lines import write_stock_lines
from hangarworks.sources.warehouse import Warehouse
from hangarworks.streaming import counts, events, flights, inventory
from hangarworks.streaming.inbox import Inbox
from hangarworks.streaming.schedule import Schedule

REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "quality": quality.quality_figures,
    "funnel": quality.funnel,
    "contradictions": quality.contradictions,
    "integrity": audit_integrity,
    "drift": lambda warehouse: feature_drift(build_features(warehouse)),
    "reliability": reliability.class_reliability,
    "failure-histogram": reliability.failure_hours_histogram,
    "weibull-curve": reliability.weibull_density_curve,
    "weibull-segments": reliability.weibull_by_segment,
    "weibull-distance": reliability.weibull_fit_distance,
    "weibull-survivors": reliability.weibull_with_survivors,
    "repair-times": reliability.repair_time_by_base,
    "monthly-repair-times": reliability.estimate_monthly_repair_times,
    "repeat-failures": reliability.time_between_failures,
    "status": workload.status_summary,
    "monthly-summary": workload.monthly_summary,
    "backlog": workload.daily_backlog,
    "availability": monthly_availability,
    "utilisation": flying.utilisation,
    "failures-per-flight-hour": flying.failures_per_flight_hour,
    "stock-grid": spares.weekly_stock_grid,
    "shortage-delays": spares.shortage_delays,
    "demand-outlook": spares.demand_outlook,
}
COMPACTABLE_TABLES = {
    table.name: table
    for table in (
        tables.FACT_EVENTS,
        tables.FACT_FLIGHT_HOURS,
        tables.FACT_INVENTORY,
        tables.QUARANTINE,
        tables.QUALITY_METRICS,
        tables.FEATURES,
        flights.FLIGHT_HOUR_TOTALS,
    )
}
STREAMS = (
    "events",
    "scores",
    "overdue",
    "outcome-counts",
    "daily-counts",
    "inventory",
    "flights",
)

_FOLDER_ARGS = {
    "raw": (
        RawFolder,
        "folder of raw sources, which may bring its own bases and crosswalk",
    ),
    "warehouse": (Warehouse, "folder of the warehouse's tables"),
    "models": (ModelFolder, "folder of saved models"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or store the table that it gives."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    for name, (opener, _) in _FOLDER_ARGS.items():
        if name in args:
            setattr(args, name, opener(spark, getattr(args, name)))
    try:
        table = args.run(args)
    except (FileNotFoundError, FileExistsError) as problem:
        raise SystemExit(str(problem)) from problem
    if table is not None and args.output:
        table.write.parquet(args.output)
    elif table is not None:
        table.show(args.rows, truncate=False)


def _load(args: argparse.Namespace) -> DataFrame:
    """Validate the raw sources and store them as one batch."""
    load_warehouse(args.raw, args.warehouse, args.batch_id, args.sources)
    return quality.funnel(args.warehouse)


def _merge(args: argparse.Namespace) -> DataFrame:
    """Merge re-extracts into the event fact, and into the feature table if there is one."""
    merged = merge_event_updates(
        args.warehouse, args.raw.event_updates(), args.raw.base_aliases()
    )
    if args.warehouse.loads(tables.FEATURES):
        refresh_feature_table(args.warehouse, merged)
    return quality.funnel(args.warehouse)


def _withdraw(args: argparse.Namespace) -> DataFrame:
    """Take a merged delivery out again, and bring back the event versions that it replaced."""
    rollback_batch(args.warehouse, args.batch_id)
    if args.warehouse.loads(tables.FEATURES):
        rebuild_feature_table(args.warehouse)
    return quality.funnel(args.warehouse)


def _replay(args: argparse.Namespace) -> None:
    """Validate quarantined events again, and merge those that now pass."""
    print(
        f"Recovered {replay_quarantined_events(args.warehouse, args.raw.base_aliases())} rows."
    )


def _compact(args: argparse.Namespace) -> None:
    """Gather the many small loads that merges and streams have added to a table."""
    args.warehouse.compact(COMPACTABLE_TABLES[args.table])


def _leftovers(args: argparse.Namespace) -> None:
    """List the replaced and unfinished files, which can be deleted while no job is running."""
    for path in args.warehouse.leftovers():
        print(path)


def _features(args: argparse.Namespace) -> None:
    """Store the feature table."""
    print(f"Stored the features of {rebuild_feature_table(args.warehouse)} events.")


def _train(args: argparse.Namespace) -> DataFrame:
    """Fit both risk models and save the better."""
    return train_risk_model(args.warehouse, args.models, args.capacity, args.trees)


def _model(args: argparse.Namespace) -> None:
    """Print the current model's metadata."""
    print(json.dumps(args.models.metadata(), indent=2))


def _score(args: argparse.Namespace) -> DataFrame:
    """Score all open events with the current model."""
    print(f"Scored {score_open_events(args.warehouse, args.models)} open events.")
    return queues.get_top_risk_events(args.warehouse.read(tables.SCORED_EVENTS))


def _queue(args: argparse.Namespace) -> DataFrame:
    """List the riskiest open events that fit the planners' capacity."""
    if args.per_base:
        capacity = queues.resolve_capacity_pct(args.models, args.capacity)
        return queues.build_base_queues(_read_scores(args), capacity).orderBy(
            "base_code", "base_rank"
        )
    return queues.build_at_risk_queue(
        args.warehouse, args.models, args.capacity
    ).orderBy("rank")


def _overview(args: argparse.Namespace) -> DataFrame:
    """Count the open and the flagged events, or give the distribution of their scores."""
    scored = _read_scores(args)
    capacity = queues.resolve_capacity_pct(args.models, args.capacity)
    if args.distribution:
        return queues.build_score_distribution(scored, capacity).orderBy("rank")
    return queues.build_queue_overview(args.warehouse, args.models, capacity)


def _read_scores(args: argparse.Namespace) -> DataFrame:
    if not args.warehouse.loads(tables.SCORED_EVENTS):
        raise SystemExit("No scores are stored. Run the score command first.")
    return args.warehouse.read(tables.SCORED_EVENTS)


def _refresh(args: argparse.Namespace) -> DataFrame:
    """Load, train and score in one run, and list the flagged events."""
    scored = refresh(args.raw, args.warehouse, args.models, args.batch_id, args.trees)
    flagged = scored.filter("flagged")
    return flagged.orderBy(flagged["risk_score"].desc(), "event_id")


def _report(args: argparse.Namespace) -> DataFrame:
    """Run a report on the warehouse."""
    report = REPORTS[args.name](args.warehouse)
    return report if args.output else report.orderBy(*report.columns)


def _rewind(args: argparse.Namespace) -> DataFrame:
    """List the events as an observer knew them at an earlier moment."""
    return workload.censor_at_horizon(args.warehouse.events(), args.horizon)


def _seasons(args: argparse.Namespace) -> DataFrame:
    """Show how the events of a period spread over the months of the year."""
    profile = workload.build_seasonal_profile(args.warehouse, args.start, args.end)
    return profile.orderBy("event_type", "month")


def _gaps(args: argparse.Namespace) -> DataFrame:
    """List the months for which an aircraft in service has not reported its flown hours."""
    return flying.find_unreported_months(args.warehouse, args.first_month, args.months)


def _export(args: argparse.Namespace) -> None:
    """Write a fact in its source's file format, replacing an earlier export."""
    if args.source == "flights":
        write_flight_files(args.warehouse.flight_hours(), args.target)
    else:
        write_stock_lines(args.warehouse.inventory(), args.target)


def _stream(args: argparse.Namespace) -> None:
    """Keep the warehouse current from a folder of arriving files."""
    warehouse = args.warehouse
    aliases = args.raw.base_aliases()
    inbox = Inbox(warehouse.spark, args.inbox, args.landed)
    schedule = Schedule(args.checkpoint, args.interval, args.state_partitions)
    extracts = inbox.event_updates if args.with_batch_ids else inbox.events
    starters = {
        "events": lambda: events.merge_events(extracts(), warehouse, aliases, schedule),
        "scores": lambda: events.rescore_incrementally(
            extracts(), warehouse, aliases, args.models, schedule
        ),
        "overdue": lambda: events.track_overdue_events(
            extracts(), warehouse, aliases, schedule
        ),
        "outcome-counts": lambda: counts.count_outcomes(
            extracts(), warehouse, aliases, schedule
        ),
        "daily-counts": lambda: counts.count_daily_events(
            extracts(), warehouse, aliases, schedule
        ),
        "inventory": lambda: inventory.track_stock_levels(
            inbox.stock_lines(), warehouse, aliases, schedule
        ),
        "flights": lambda: flights.track_flight_hours(inbox, warehouse, schedule),
    }
    if args.name == "scores" and "models" not in args:
        raise SystemExit("The scores stream needs --models.")
    starters[args.name]().awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hangarworks", description=__doc__)
    parser.set_defaults(output=None)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *folders: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in folders:
            sub.add_argument(f"--{name}", required=True, help=_FOLDER_ARGS[name][1])
        if run.__annotations__["return"] is DataFrame:
            sub.add_argument(
                "--rows", type=int, default=40, help="how many rows to show"
            )
            sub.add_argument(
                "--output", help="write all rows to this new Parquet folder instead"
            )
        return sub

    capacity = {"type": int, "choices": range(1, 101), "metavar": "PERCENT"}
    load = command(_load, "raw", "warehouse")
    load.add_argument("--sources", nargs="+", choices=SOURCES, default=list(SOURCES))
    whole_chain = command(_refresh, "raw", "warehouse", "models")
    for sub in (load, whole_chain):
        sub.add_argument("--batch-id", default=FULL_HISTORY_BATCH)
    command(_merge, "raw", "warehouse")
    command(_withdraw, "warehouse").add_argument("--batch-id", required=True)
    command(_replay, "raw", "warehouse")
    command(_compact, "warehouse").add_argument("table", choices=COMPACTABLE_TABLES)
    command(_leftovers, "warehouse")
    command(_features, "warehouse")
    train = command(_train, "warehouse", "models")
    train.add_argument("--capacity", default=DEFAULT_CAPACITY_PCT, **capacity)
    for sub in (train, whole_chain):
        sub.add_argument(
            "--trees", type=int, default=DEFAULT_TREES, help="of the boosted model"
        )
    command(_model, "models")
    command(_score, "warehouse", "models")
    queue, overview = (
        command(run, "warehouse", "models") for run in (_queue, _overview)
    )
    for sub in (queue, overview):
        sub.add_argument("--capacity", **capacity)
    queue.add_argument(
        "--per-base", action="store_true", help="give each base its own queue"
    )
    overview.add_argument(
        "--distribution", action="store_true", help="rank all open events"
    )
    command(_report, "warehouse").add_argument("name", choices=REPORTS)
    moment = {"type": datetime.fromisoformat, "required": True, "metavar": "ISO_TIME"}
    command(_rewind, "warehouse").add_argument("--horizon", **moment)
    seasons = command(_seasons, "warehouse")
    seasons.add_argument("--start", **moment)
    seasons.add_argument("--end", **moment)
    gaps = command(_gaps, "warehouse")
    gaps.add_argument(
        "--first-month", type=date.fromisoformat, required=True, metavar="ISO_DATE"
    )
    gaps.add_argument("--months", type=int, default=12)
    export = command(_export, "warehouse")
    export.add_argument("source", choices=("flights", "inventory"))
    export.add_argument("--target", required=True)
    stream = command(_stream, "raw", "warehouse")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--inbox", required=True, help="folder into which files arrive")
    stream.add_argument(
        "--checkpoint", required=True, help="where the stream keeps its progress"
    )
    stream.add_argument("--models", default=argparse.SUPPRESS, help="needed for scores")
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="fixed by a stream's first start"
    )
    stream.add_argument("--landed", action="store_true", help="the files are Parquet")
    stream.add_argument(
        "--with-batch-ids", action="store_true", help="events carry a batch_id"
    )
    return parser

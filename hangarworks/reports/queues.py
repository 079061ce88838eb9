"""Work queues of the highest-risk open events, limited to planner capacity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hangarworks.domain import DEFAULT_CAPACITY_PCT
from hangarworks.functions.drivers import drivers_from_json, drivers_text
from hangarworks.functions.numbers import double_array, flagged_count
from hangarworks.functions.text import literal
from hangarworks.model.store import ModelFolder
from hangarworks.operators.frames import with_sql_columns, sketch, summarize
from hangarworks.operators.ordered import with_row_numbers
from hangarworks.sources.tables import SCORED_EVENTS
from hangarworks.sources.warehouse import Warehouse

_RISK_SORT_ORDER = ("-risk_score", "event_id")


def build_at_risk_queue(
    warehouse: Warehouse,
    model_store: ModelFolder | None = None,
    capacity_pct: int | None = None,
) -> DataFrame:
    """Build the ranked fleet-wide queue with readable risk drivers; empty if nothing is scored.

    `capacity_pct` defaults to the capacity used to evaluate the current model.
    """
    scored_df = warehouse.read(SCORED_EVENTS)
    return (
        _rank_and_flag(scored_df, resolve_capacity_pct(model_store, capacity_pct))
        .filter("flagged")
        .selectExpr(
            "position AS rank",
            "event_id",
            "aircraft_tail",
            "component_class",
            "base_code",
            "priority_code",
            "risk_score",
            f"{drivers_text(drivers_from_json('top_drivers_json'))} AS top_drivers",
        )
    )


def flag_open_events(
    warehouse: Warehouse, model_store: ModelFolder, capacity_pct: int | None = None
) -> DataFrame:
    """Return all scored events with the model name, flagging those in the fleet-wide queue."""
    model_name = model_store.metadata().get("selected_model")
    scored_df = warehouse.read(SCORED_EVENTS)
    return _rank_and_flag(
        scored_df, resolve_capacity_pct(model_store, capacity_pct)
    ).selectExpr(
        "event_id",
        "aircraft_tail",
        "base_code",
        "component_class",
        "priority_code",
        f"{literal(model_name) if model_name else 'string(NULL)'} AS selected_model",
        "risk_score",
        "percentile_rank",
        "flagged",
    )


def build_queue_overview(
    warehouse: Warehouse, model_store: ModelFolder, capacity_pct: int | None = None
) -> DataFrame:
    """Return one row of queue summary metrics from stored scores; empty if nothing is scored."""
    capacity_pct = resolve_capacity_pct(model_store, capacity_pct)
    model_name = model_store.metadata().get("selected_model")
    return summarize(
        _rank_and_flag(warehouse.read(SCORED_EVENTS), capacity_pct),
        n_open="count(1)",
        capacity_pct=f"{capacity_pct:d}",
        n_flagged="count_if(flagged)",
        model_label=literal(
            model_name.replace("_", " ").title() if model_name else "N/A"
        ),
        highest_score="max(risk_score)",
        lowest_flagged_score="min(risk_score) FILTER (WHERE flagged)",
        lowest_score="min(risk_score)",
    ).filter("n_open > 0")


def build_score_distribution(
    scored_df: DataFrame, capacity_pct: int = DEFAULT_CAPACITY_PCT
) -> DataFrame:
    """Rank all materialized scores and flag those within capacity to show the cutoff."""
    return _rank_and_flag(scored_df, capacity_pct).selectExpr(
        "position AS rank", "event_id", "risk_score", "flagged"
    )


def get_top_risk_events(scored_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the highest-risk events, taking the top N per partition to avoid a full sort."""
    top_df = scored_df.orderBy(scored_df["risk_score"].desc(), "event_id").limit(top_n)
    output_columns = ("event_id", "aircraft_tail", "component_class", "risk_score")
    struct_expr = f"struct(-risk_score, {', '.join(output_columns)})"
    collected_df = summarize(top_df, events=f"sort_array(collect_list({struct_expr}))")
    return collected_df.selectExpr("posexplode(events)").selectExpr(
        "pos + 1 AS rank", *(f"col.{name}" for name in output_columns)
    )


def build_base_queues(
    scored_df: DataFrame, capacity_pct: int = DEFAULT_CAPACITY_PCT
) -> DataFrame:
    """Build per-base queues, marking events also in the fleet queue. Requires materialized scores."""
    fleet_queue_df = _rank_and_flag(scored_df, capacity_pct).filter("flagged")
    return (
        _rank_and_flag(scored_df, capacity_pct, by=["base_code"])
        .filter("flagged")
        .join(
            fleet_queue_df.selectExpr("event_id", "true AS in_fleet_queue"),
            "event_id",
            "left",
        )
        .selectExpr(
            "base_code",
            "position AS base_rank",
            "event_id",
            "aircraft_tail",
            "component_class",
            "risk_score",
            "group_size AS n_open",
            "coalesce(in_fleet_queue, false) AS in_fleet_queue",
        )
    )


def compare_queues(
    before_df: DataFrame, after_df: DataFrame, capacity_pct: int = DEFAULT_CAPACITY_PCT
) -> DataFrame:
    """Compare the fleet-wide queue between two materialized score snapshots of all open events.

    Events are never deleted, so an event missing from the later snapshot has been closed.
    """
    old_queue_df = _rank_and_flag(before_df, capacity_pct).filter("flagged")
    old_ranks_df = old_queue_df.selectExpr("event_id", "position AS rank_before")
    new_ranks_df = _rank_and_flag(after_df, capacity_pct).selectExpr(
        "event_id", "IF(flagged, position, NULL) AS rank_after", "risk_score"
    )
    movement_expr = """CASE
        WHEN rank_before IS NULL THEN 'entered'
        WHEN rank_after IS NOT NULL THEN 'stayed'
        WHEN risk_score IS NULL THEN 'closed'
        ELSE 'dropped'
    END"""
    queued_df = old_ranks_df.join(new_ranks_df, "event_id", "full").filter(
        "rank_before > 0 OR rank_after > 0"
    )
    return queued_df.selectExpr(
        "event_id",
        "rank_before",
        "rank_after",
        f"{movement_expr} AS movement",
        "risk_score",
    )


def estimate_thresholds(scored_df: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the lowest flagged score at each capacity from 1 to 100 percent, without ranking.

    A single mergeable quantile sketch covers all capacities. Its rank error is at most
    1 / `accuracy` of the open event count.
    """
    percentiles_expr = double_array(pct / 100 for pct in range(1, 101))
    quantiles_df = sketch(
        scored_df,
        n_open="count(1)",
        negated=f"percentile_approx(-risk_score, {percentiles_expr}, {accuracy})",
    )
    return quantiles_df.selectExpr("n_open", "posexplode(negated)").selectExpr(
        "pos + 1 AS capacity_pct",
        "n_open",
        f"{flagged_count('n_open', '(pos + 1)')} AS n_wanted",
        "-col AS threshold",
    )


def resolve_capacity_pct(
    model_store: ModelFolder | None, capacity_pct: int | None
) -> int:
    """Return `capacity_pct`, falling back to the model's evaluation capacity, then the default."""
    if capacity_pct is not None:
        return capacity_pct
    return (model_store.metadata() if model_store else {}).get(
        "capacity_pct", DEFAULT_CAPACITY_PCT
    )


def _rank_and_flag(
    scored_df: DataFrame, capacity_pct: int, by: Sequence[str] = ()
) -> DataFrame:
    if capacity_pct not in range(1, 101):
        raise ValueError(
            f"The capacity must be a whole percentage from 1 to 100: {capacity_pct}"
        )
    ranked_df = with_row_numbers(scored_df, _RISK_SORT_ORDER, by, stored=True)
    return with_sql_columns(
        ranked_df,
        flagged=f"position <= {flagged_count('group_size', int(capacity_pct))}",
    )

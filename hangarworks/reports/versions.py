"""Version history reports for events that were extracted more than once."""

from pyspark.sql import DataFrame

from hangarworks.operators.dedupe import version_order_expr
from hangarworks.operators.frames import with_sql_columns, summarize
from hangarworks.operators.lineage import materialize
from hangarworks.operators.lookup import join_lookup
from hangarworks.operators.ordered import with_previous_value
from hangarworks.operators.rules import filter_accepted
from hangarworks.sources.tables import FACT_EVENTS


def summarize_superseded_versions(versions: DataFrame) -> DataFrame:
    """Return the version count and retained version of each event with multiple accepted rows."""
    columns = list(FACT_EVENTS.columns)
    ordering_cols = [*columns[1 : columns.index("status") + 1], "record_loaded_at"]
    events = summarize(
        versions,
        ["event_id"],
        n_versions="count(1)",
        first_loaded_at="min(record_loaded_at)",
        kept=f"max({version_order_expr(ordering_cols, FACT_EVENTS.precedence)})",
        status_differs="min(status) != max(status)",
    )
    return events.filter("n_versions > 1").selectExpr(
        "event_id",
        "n_versions",
        "first_loaded_at",
        "kept.record_loaded_at AS kept_loaded_at",
        "kept.status AS kept_status",
        "status_differs",
    )


def find_reopened_events(versions: DataFrame) -> DataFrame:
    """Find events whose status changes from Closed to Open when ordered by load time.

    Open sorts first on ties, so an event was reopened if and only if its last Open version is
    later than its first Closed version. Only those few events need to be sorted.
    """
    status_records = materialize(
        versions.selectExpr(
            "event_id", "record_loaded_at", "status = 'Closed' AS is_closed"
        )
    ).filter("record_loaded_at IS NOT NULL")
    reopened_events = summarize(
        status_records,
        ["event_id"],
        last_open="max(IF(is_closed, NULL, record_loaded_at))",
        first_closed="min(IF(is_closed, record_loaded_at, NULL))",
    ).filter("last_open > first_closed")
    reopened_records = join_lookup(
        status_records,
        reopened_events.select("event_id"),
        "event_id",
        "semi",
        like=status_records,
    )
    history = with_previous_value(
        reopened_records.distinct(),
        "is_closed",
        by="event_id",
        time="record_loaded_at",
        then=["is_closed"],
    )
    return summarize(
        with_sql_columns(history, reopens="previous_is_closed AND NOT is_closed"),
        ["event_id"],
        n_versions="count(1)",
        n_reopenings="count_if(reopens)",
        first_reopened_at="min(IF(reopens, record_loaded_at, NULL))",
        last_status="IF(max(struct(record_loaded_at, is_closed)).is_closed, 'Closed', 'Open')",
    )


def compute_batch_outcomes(
    validated_updates: DataFrame, existing_events: DataFrame
) -> DataFrame:
    """Count row outcomes per batch as if the batches were upserted in ascending order.

    No merge is run. The fact table's version before a batch is the maximum of the existing
    version and those of earlier batches: a running maximum over one row per event and batch.
    `existing_events` only needs to contain the events referenced by the updates.
    """
    updates = materialize(
        validated_updates.selectExpr(*FACT_EVENTS.columns, "rule_broken")
    )
    version_expr = version_order_expr(
        list(FACT_EVENTS.columns)[1:], FACT_EVENTS.precedence
    )
    incoming_versions = summarize(
        filter_accepted(updates),
        ["event_id", "batch_id"],
        version=f"max({version_expr})",
    )
    existing_versions = existing_events.selectExpr(
        "event_id", "string(NULL) AS batch_id", version_expr
    )
    version_history = with_sql_columns(
        incoming_versions.union(existing_versions),
        held="""max(version) OVER (PARTITION BY event_id ORDER BY batch_id NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
    )
    outcomes = summarize(
        version_history,
        ["batch_id"],
        n_events="count(1)",
        events_inserted="count_if(held IS NULL)",
        events_updated="count_if(version > held)",
        events_ignored="count_if(version <= held)",
    )
    totals = summarize(
        updates, ["batch_id"], rows_in="count(1)", rows_rejected="count(rule_broken)"
    )
    return (
        totals.join(outcomes, "batch_id", "left")
        .fillna(0)
        .selectExpr(
            *totals.columns,
            "rows_in - rows_rejected - n_events AS rows_superseded",
            "events_inserted",
            "events_updated",
            "events_ignored",
        )
    )

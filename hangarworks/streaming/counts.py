"""Running counts over streaming event extracts, kept in Spark's state store."""

from pyspark.sql import DataFrame

from hangarworks.domain import IS_FAILURE
from hangarworks.operators.frames import with_sql_columns, summarize
from hangarworks.operators.rules import filter_accepted
from hangarworks.sources.tables import Table
from hangarworks.sources.warehouse import Warehouse
from hangarworks.streaming.events import check_piece
from hangarworks.streaming.schedule import MicroBatch, ChainedQueries, Schedule

OUTCOME_COUNTS = Table(
    "batch_outcome_counts",
    {
        "batch_id": "string",
        "outcome": "string",
        "n_rows": "bigint",
        "batch_share": "double",
    },
)
DAILY_EVENT_COUNTS = Table(
    "daily_event_counts",
    {
        "opened_date": "date",
        "base_code": "string",
        "n_events": "bigint",
        "n_failures": "bigint",
    },
)


def count_outcomes(
    stream_df: DataFrame,
    warehouse: Warehouse,
    aliases_df: DataFrame,
    schedule: Schedule,
) -> ChainedQueries:
    """Maintain `batch_outcome_counts`: row counts per batch by first failed rule or 'accepted'."""

    def count_micro_batch(micro_batch: MicroBatch) -> DataFrame:
        group_exprs = ["batch_id", "coalesce(rule_broken, 'accepted') AS outcome"]
        counts_df = summarize(
            check_piece(micro_batch, warehouse, aliases_df),
            group_exprs,
            n_rows="count(1)",
        )
        return with_sql_columns(counts_df, piece=f"{micro_batch.number}L")

    def write_totals(micro_batch: MicroBatch) -> None:
        batch_share = "n_rows / sum(n_rows) OVER (PARTITION BY batch_id)"
        warehouse.replace(
            OUTCOME_COUNTS, with_sql_columns(micro_batch.rows, batch_share=batch_share)
        )

    queries = ChainedQueries(
        stream_df, schedule, "batch_id string, outcome string, n_rows long, piece long"
    )
    totals_df = summarize(
        queries.findings, ["batch_id", "outcome"], n_rows="sum(n_rows)"
    )
    return queries.start(count_micro_batch, totals_df, write_totals, "complete")


def count_daily_events(
    stream_df: DataFrame,
    warehouse: Warehouse,
    aliases_df: DataFrame,
    schedule: Schedule,
) -> ChainedQueries:
    """Maintain `daily_event_counts`: exact event and failure counts per opening date and base.

    Each event version emits a row for the event count, and failures emit another for the failure
    count. Deduplication state is keyed per event ID, so a busy day creates no large state row.
    """

    def extract_count_keys(micro_batch: MicroBatch) -> DataFrame:
        return filter_accepted(
            check_piece(micro_batch, warehouse, aliases_df)
        ).selectExpr(
            "CAST(opened_at AS date) AS opened_date",
            "base_code",
            "event_id",
            f"explode(IF({IS_FAILURE}, array(false, true), array(false))) AS as_failure",
        )

    def write_totals(micro_batch: MicroBatch) -> None:
        warehouse.replace(DAILY_EVENT_COUNTS, micro_batch.rows)

    key_schema = (
        "opened_date date, base_code string, event_id string, as_failure boolean"
    )
    queries = ChainedQueries(stream_df, schedule, key_schema)
    totals_df = summarize(
        queries.findings,
        ["opened_date", "base_code"],
        n_events="count_if(NOT as_failure)",
        n_failures="count_if(as_failure)",
    )
    return queries.start(extract_count_keys, totals_df, write_totals, "complete")

"""Load raw sources into the star schema, quarantining rejects and recording row counts."""

import uuid
from collections.abc import Collection
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame

from hangarworks.domain import FULL_HISTORY_BATCH
from hangarworks.functions.dates import date_literal, time_literal, utc_now
from hangarworks.functions.text import literal, is_in
from hangarworks.ingest.calendar_days import build_date_dimension
from hangarworks.ingest.events import validate_events
from hangarworks.ingest.flights import validate_flights
from hangarworks.ingest.inventory import validate_inventory
from hangarworks.ingest.registers import validate_aircraft, validate_components
from hangarworks.operators.frames import with_sql_columns, create_literal_df, summarize
from hangarworks.operators.lineage import materialize, materialize_with_metrics
from hangarworks.operators.rules import filter_accepted, filter_rejected
from hangarworks.session import run_concurrently, get_min_slice_rows
from hangarworks.sources import tables
from hangarworks.sources.raw import RawFolder
from hangarworks.sources.tables import Table
from hangarworks.sources.warehouse import Warehouse, deduplicate_per_batch

# Maps each source name, as recorded in the quarantine, to its target table.
SOURCES = {
    "aircraft": tables.DIM_AIRCRAFT,
    "components": tables.DIM_COMPONENT,
    "events": tables.FACT_EVENTS,
    "flights": tables.FACT_FLIGHT_HOURS,
    "inventory": tables.FACT_INVENTORY,
}

_COUNT_AGGREGATES = {"n_read": "count(1)", "n_valid": "count_if(rule_broken IS NULL)"}


def load_warehouse(
    reader: RawFolder,
    warehouse: Warehouse,
    batch_id: str = FULL_HISTORY_BATCH,
    sources: Collection[str] = tuple(SOURCES),
) -> None:
    """Validate the raw sources and write them to the warehouse as one batch.

    Dimensions are written first because facts are validated against them. Invalid records are
    quarantined and never fail the run. A rerun, including after a failure, overwrites only this
    batch's data for the selected sources.
    """
    if unknown := set(sources) - set(SOURCES):
        raise ValueError(
            f"Unknown sources {sorted(unknown)}; choose from {list(SOURCES)}."
        )

    validators = {
        "aircraft": lambda: validate_aircraft(
            reader.aircraft(), reader.bases(), batch_id
        ),
        "components": lambda: validate_components(
            reader.components(), warehouse.aircraft(), batch_id
        ),
        "events": lambda: validate_events(
            reader.events(), warehouse, reader.base_aliases(), batch_id
        ),
        "flights": lambda: validate_flights(reader.flight_files(), warehouse, batch_id),
        "inventory": lambda: validate_inventory(
            reader.stock_lines(), reader.base_aliases(), batch_id
        ),
    }

    def load_source(source: str) -> None:
        if source in sources:
            load_run.store(source, validators[source]())

    def load_maintenance() -> None:
        load_source("components")
        load_source("events")

    def load_fleet() -> None:
        load_source("aircraft")
        run_concurrently(reader.spark, load_maintenance, lambda: load_source("flights"))

    def load_bases_and_inventory() -> None:
        if "aircraft" in sources:
            warehouse.replace(tables.DIM_BASE, reader.bases())
        load_source("inventory")

    if "events" in sources:
        warehouse.clear(
            tables.MERGED_RECORDS, warehouse.loads(tables.MERGED_RECORDS, batch_id)
        )
    with LoadRun(warehouse, batch_id) as load_run:
        run_concurrently(reader.spark, load_fleet, load_bases_and_inventory)


def get_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return `table_name` and the reader-visible `row_count` of each table in a full load."""
    count_dfs = (
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(1) AS row_count"
        )
        for table in tables.LOADED_TABLES
    )
    return reduce(DataFrame.unionByName, count_dfs)


def refresh_calendar(warehouse: Warehouse) -> None:
    """Update the date dimension to span exactly the opening dates of the current events.

    If events still exist on or beyond both of its boundary dates, only those events are read.
    """
    events_df = warehouse.events("opened_at")

    def get_date_range(df: DataFrame, column: str = "opened_at") -> tuple:
        return tuple(
            summarize(df, lo=f"date(min({column}))", hi=f"date(max({column}))").first()
        )

    current_range = target_range = (None, None)
    if warehouse.loads(tables.DIM_DATE):
        current_range = get_date_range(warehouse.read(tables.DIM_DATE), "date")
        first, last = (
            f"CAST({date_literal(day)} AS timestamp_ntz)" for day in current_range
        )
        target_range = get_date_range(
            events_df.filter(
                f"opened_at < {first} + INTERVAL 1 DAY OR opened_at >= {last}"
            )
        )
    if (
        target_range[0] is None
        or target_range[0] > current_range[0]
        or target_range[1] < current_range[1]
    ):
        target_range = get_date_range(events_df)
    if target_range != current_range:
        boundary_rows = ({"opened_at": day} for day in target_range)
        calendar_df = build_date_dimension(
            create_literal_df(warehouse.spark, {"opened_at": "date"}, boundary_rows)
        )
        warehouse.replace(tables.DIM_DATE, calendar_df)


class LoadRun:
    """Context manager for a load. On success, writes audit rows and refreshes the date dimension.

    With `batch_id`, the run overwrites that batch. With `part`, it appends each row to the batch
    in its `batch_id` column, replacing the output of any earlier run of that part.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        batch_id: str | None = None,
        *,
        part: str | None = None,
    ):
        self._warehouse = warehouse
        self._batch_id = batch_id
        self._part = part
        self._started_at = time_literal(utc_now())
        self._checked: dict[str, DataFrame] = {}
        self._funnel: list[dict] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *_) -> None:
        if exc_type is None and self._checked:
            steps = [self._store_rejects, self._store_funnel]
            if "events" in self._checked:
                steps.append(partial(refresh_calendar, self._warehouse))
            run_concurrently(self._warehouse.spark, *steps)

    def store(
        self, source: str, validated_df: DataFrame, *, stored: bool = False
    ) -> DataFrame:
        """Write a source's accepted rows, deduplicated by key and batch.

        Returns the accepted rows before deduplication. The input is checkpointed, unless `stored`
        marks it as already materialized, so that the source is read and parsed only once for the
        table, the row counts and the quarantine.
        """
        if self._part is None:
            self._checked[source] = self._replace_batch(SOURCES[source], validated_df)
        else:
            self._checked[source] = (
                validated_df if stored else materialize(validated_df)
            )
            self._add_to_batches(SOURCES[source], self._checked[source])
        return filter_accepted(self._checked[source])

    def _replace_batch(self, table: Table, validated_df: DataFrame) -> DataFrame:
        validated_df, counts = materialize_with_metrics(
            validated_df, **_COUNT_AGGREGATES
        )
        output_df = _build_table_rows(table, validated_df, counts["n_valid"])
        n_stored = self._warehouse.replace(table, output_df, self._batch_id)
        self._count(table, self._batch_id, n_stored=n_stored, **counts)
        return validated_df

    def _add_to_batches(self, table: Table, validated_df: DataFrame) -> None:
        key_count_expr = (
            f"count(DISTINCT IF(rule_broken IS NULL, {table.key}, NULL))"
            if table.key
            else "0"
        )
        batch_counts = summarize(
            validated_df, ["batch_id"], n_stored=key_count_expr, **_COUNT_AGGREGATES
        ).collect()
        self._add(
            table,
            _build_table_rows(
                table, validated_df, sum(counts.n_valid for counts in batch_counts)
            ),
        )
        for counts in batch_counts:
            self._count(table, **counts.asDict())

    def _add(self, table: Table, df: DataFrame) -> None:
        self._warehouse.add(table, df, self._part)
        self._warehouse.gather_if_due(table, self._part)

    def _count(
        self, table: Table, batch_id: str, n_read: int, n_valid: int, n_stored: int
    ) -> None:
        stages = [("validate", n_read, n_valid), ("dedupe", n_valid, n_stored)]
        for stage, rows_in, rows_out in stages if table.key else stages[:1]:
            values = (
                table.name,
                stage,
                rows_in,
                rows_out,
                rows_in - rows_out,
                batch_id,
            )
            self._funnel.append(
                dict(zip(tables.QUALITY_METRICS.columns, values, strict=True))
            )

    def _store_rejects(self) -> None:
        """Quarantine rejected rows, rebalancing only the sources that would write small files."""
        sparse_dfs, output_dfs = [], []
        for source, validated_df in self._checked.items():
            group = output_dfs if self._rejects_fill_files(source) else sparse_dfs
            group.append(build_quarantine_rows(source, validated_df))
        if sparse_dfs:
            output_dfs.append(
                reduce(DataFrame.unionByName, sparse_dfs).hint("rebalance")
            )
        quarantine_df = reduce(DataFrame.unionByName, output_dfs)
        quarantine_df = with_sql_columns(
            quarantine_df, quarantine_id="uuid()", quarantined_at=self._started_at
        )
        self._replace_own(
            tables.QUARANTINE, quarantine_df, is_in("source_table", self._checked)
        )

    def _rejects_fill_files(self, source: str) -> bool:
        n_rejects = sum(
            row["rows_quarantined"]
            for row in self._funnel
            if (row["table_name"], row["stage"]) == (SOURCES[source].name, "validate")
        )
        n_files = n_rejects // get_min_slice_rows(self._warehouse.spark)
        return n_files > 0 and n_files >= self._checked[source].rdd.getNumPartitions()

    def _store_funnel(self) -> None:
        metrics_df = create_literal_df(
            self._warehouse.spark, tables.QUALITY_METRICS.columns, self._funnel
        )
        metrics_df = with_sql_columns(
            metrics_df, metric_id="uuid()", created_at=self._started_at
        )
        replace_where = is_in(
            "table_name", (SOURCES[source].name for source in self._checked)
        )
        self._replace_own(tables.QUALITY_METRICS, metrics_df, replace_where)

    def _replace_own(self, table: Table, df: DataFrame, replace_where: str) -> None:
        """Replace the load's audit rows, keeping those of sources that this run did not read."""
        if self._part is not None:
            self._add(table, df)
            return
        load_ids = self._warehouse.loads(table, self._batch_id)
        df = with_sql_columns(df, load_id=literal(self._batch_id))
        if load_ids and len(self._checked) < len(SOURCES):
            df = df.unionByName(
                self._warehouse.stored_rows(table, load_ids).filter(
                    f"NOT {replace_where}"
                )
            )
        self._warehouse.replace_loads(table, df, load_ids)


def _build_table_rows(table: Table, validated_df: DataFrame, n_valid: int) -> DataFrame:
    """Deduplicate accepted rows or, for keyless tables, add a surrogate id unique across loads."""
    accepted_df = filter_accepted(validated_df).selectExpr(*table.columns)
    if table.key:
        return deduplicate_per_batch(table, accepted_df, n_valid)
    return with_sql_columns(
        accepted_df,
        id=f"concat('{uuid.uuid4().hex}-', hex(monotonically_increasing_id()))",
    )


def build_quarantine_rows(
    source: str, validated_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return a source's rejected records in the quarantine schema, plus `passthrough_columns`."""
    location_expr = (
        "concat(file_name, ', record ', record_number, ': ')"
        if source == "flights"
        else "''"
    )
    value_expr = """coalesce(concat('"', bad_value, '"'), 'missing')"""
    return filter_rejected(validated_df).selectExpr(
        f"'{source}' AS source_table",
        "record_key",
        "rule_broken",
        f"concat({location_expr}, bad_field, ' is ', {value_expr}) AS detail",
        "raw_row_json",
        "batch_id",
        *passthrough_columns,
    )

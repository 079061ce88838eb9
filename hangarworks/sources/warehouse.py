"""Warehouse storage: one directory per table, with one Parquet partition per load.

A load is a batch, an increment to a batch (`<batch id> ++ <part>`, from a merge or micro-batch),
or `FULL_LOAD` for tables that are always overwritten in full. Every write goes to new directories
and then commits the table's next manifest, `contents-<n>.json`, which lists the current ones.
Writes are therefore atomic and idempotent, and running queries keep a consistent snapshot.

A key may appear in several loads. The write that introduces the duplicate resolves which row is
current and records the key and load of each superseded row. Reads then scan the table and filter
those rows out. Superseded rows stay in storage and become visible again if the load that
superseded them is replaced.
"""

import json
import re
import time
import uuid
from collections import Counter, deque
from collections.abc import Iterable, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from threading import Lock
from urllib.parse import quote, quote_plus, unquote, unquote_plus

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hangarworks.functions.text import literal
from hangarworks.operators.dedupe import (
    DIGEST_COLUMN,
    content_digest_expr,
    deduplicate_by_key,
    find_superseded_versions,
    split_duplicate_candidates,
)
from hangarworks.operators.frames import to_ddl, with_sql_columns, create_literal_df
from hangarworks.operators.lookup import is_broadcastable, join_lookup, split_by_keys
from hangarworks.session import get_min_slice_rows
from hangarworks.sources import files, tables
from hangarworks.sources.tables import Table

FULL_LOAD = "whole"

# Retention period for replaced files, which running queries may still be reading.
GRACE_SECONDS = 6 * 3600

# Every GATHER_EVERY micro-batches or merges, compact increments smaller than SMALL_LOAD_BYTES.
GATHER_EVERY = 16
SMALL_LOAD_BYTES = 64 * 1024 * 1024

# Load IDs come from data, so they are URL-encoded in paths; this represents an empty ID.
_EMPTY_NAME_PLACEHOLDER = "~"
_PART_SEPARATOR = " ++ "
_MANIFEST_FILE_PATTERN = re.compile(r"contents-(\d+)\.json")

# Column metadata key holding the value of a constant `load_id` column.
_ONLY_VALUE = "only_value"


class ConcurrentModificationError(RuntimeError):
    """Another job changed the loads being replaced. Nothing was committed; retry the write."""


@dataclass(frozen=True)
class _Manifest:
    """The directories of each load and of the superseded keys, relative to the table root."""

    number: int = 0
    loads: dict[str, str] = field(default_factory=dict)
    superseded: str | None = None

    @property
    def file_name(self) -> str:
        return f"contents-{self.number:08d}.json"

    @property
    def paths(self) -> set[str]:
        return {self.file_name, *self.loads.values(), self.superseded} - {None}


class Warehouse:
    """Reads and writes the tables under a root directory. A missing table reads as empty.

    An instance deletes only files that it both wrote and replaced, once `GRACE_SECONDS` have
    passed. Use `leftovers` to list orphan files from earlier runs.
    """

    scans_events = True

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.folder = str(root_dir)
        self._own_paths: set[str] = set()
        self._replaced: deque[tuple[float, str]] = deque()
        self._tidying = Lock()

    def bases(self) -> DataFrame:
        """Read the base dimension."""
        return self.read(tables.DIM_BASE)

    def aircraft(self) -> DataFrame:
        """Read the aircraft dimension."""
        return self.read(tables.DIM_AIRCRAFT)

    def components(self) -> DataFrame:
        """Read the component dimension."""
        return self.read(tables.DIM_COMPONENT)

    def events(self, *columns: str) -> DataFrame:
        """Read the given event columns (default: all), joining `component_class` if requested."""
        events_df = self.read(tables.FACT_EVENTS)
        if "component_class" in columns:
            classes_df = self.components().select("component_id", "component_class")
            events_df = join_lookup(
                events_df, classes_df, "component_id", "inner", like=self.event_keys()
            )
        return events_df.select(*columns) if columns else events_df

    def event_keys(self) -> DataFrame:
        """Read the aircraft, component, opening time and ID of every stored event version."""
        versions_df = self.stored_rows(tables.FACT_EVENTS)
        return versions_df.select(
            "aircraft_tail", "component_id", "opened_at", "event_id"
        )

    def flight_hours(self) -> DataFrame:
        """Read the flight-hours fact table."""
        return self.read(tables.FACT_FLIGHT_HOURS)

    def inventory(self) -> DataFrame:
        """Read the inventory fact table."""
        return self.read(tables.FACT_INVENTORY)

    def read(self, table: Table, *, stamps: bool = False) -> DataFrame:
        """Read the table's current rows, including audit columns if `stamps` is set."""
        manifest = self._contents(table)
        df = self._scan(table, manifest.loads.values())
        if manifest.superseded:
            df = _drop_superseded_rows(df, self._superseded(table, manifest), table.key)
        return df.selectExpr(*(table.stored_columns if stamps else table.columns))

    def stored_rows(
        self, table: Table, load_ids: str | Iterable[str] | None = None
    ) -> DataFrame:
        """Read the given loads (default: all) with their `load_id`, including superseded rows."""
        load_dirs = self._contents(table).loads
        selected_ids = (
            load_dirs
            if load_ids is None
            else [load_ids] if isinstance(load_ids, str) else load_ids
        )
        return self._scan(
            table,
            [load_dirs[load_id] for load_id in selected_ids if load_id in load_dirs],
        ).drop(DIGEST_COLUMN)

    def loads(self, table: Table, batch_id: str | None = None) -> list[str]:
        """List the table's load IDs, optionally limited to one batch and its increments."""
        load_dirs = self._contents(table).loads
        return [
            load_id
            for load_id in load_dirs
            if batch_id in (None, load_id, _parse_load_id(load_id)[0])
        ]

    def replace(self, table: Table, df: DataFrame, load_id: str = FULL_LOAD) -> int:
        """Overwrite a load and its increments with `df`, and return the row count."""
        df = with_sql_columns(df, load_id=literal(load_id)).withMetadata(
            "load_id", {_ONLY_VALUE: load_id}
        )
        return self.replace_loads(table, df, self.loads(table, load_id))

    def add(self, table: Table, df: DataFrame, part: str) -> int:
        """Append rows to their batches, replacing any earlier write with the same part name."""
        previous_ids = [
            load_id
            for load_id in self.loads(table)
            if _parse_load_id(load_id)[1] == part
        ]
        return self.replace_loads(
            table, _with_part_load_id(table, df, part), previous_ids
        )

    def replace_loads(
        self, table: Table, df: DataFrame, load_ids: Iterable[str]
    ) -> int:
        """Atomically remove `load_ids` and overwrite the loads named in the `load_id` column.

        Keys must be unique within each load.
        """
        new_loads, n_rows = self._write(table, df)
        self._switch(table, new_loads, set(load_ids))
        return n_rows

    def clear(self, table: Table, load_ids: Iterable[str]) -> None:
        """Atomically remove the given loads from a table."""
        self._switch(table, {}, set(load_ids))

    def compact(self, table: Table) -> None:
        """Compact each batch's increments into one load, deduplicating by key within the batch.

        Compaction never changes read results, even if a batch is later replaced. The latest
        `<series> #<number>` part of each series is skipped because it may be replayed after a
        failure, so streams can keep running during compaction.
        """
        self._gather(table, self._settled_additions(table))

    def gather_if_due(self, table: Table, part: str) -> None:
        """Compact the table's small increments after every `GATHER_EVERY` parts of a series.

        This makes the number of directories a read lists grow with table size rather than age.
        Large loads are never rewritten, and compaction is abandoned on a write conflict.
        """
        part_number = part.rpartition(" #")[2]
        if not part_number.isdecimal() or (int(part_number) + 1) % GATHER_EVERY:
            return
        small_loads = {
            load_id: load_dir
            for load_id, load_dir in self._settled_additions(table).items()
            if _parse_load_id(load_id)[1] != part
            and files.get_file_count_and_size(self.spark, self._path(table, load_dir))[
                1
            ]
            < SMALL_LOAD_BYTES
        }
        loads_per_batch = Counter(_parse_load_id(load_id)[0] for load_id in small_loads)
        to_compact = {
            load_id: small_loads[load_id]
            for load_id in small_loads
            if loads_per_batch[_parse_load_id(load_id)[0]] > 1
        }
        with suppress(ConcurrentModificationError):
            self._gather(table, to_compact)

    def leftovers(self) -> list[str]:
        """List orphan files and directories. They are safe to delete while no job is running."""

        def find_orphans(directory: str, live_paths: set[str]) -> Iterable[str]:
            for name in files.children(self.spark, directory):
                path = f"{directory}/{name}"
                if any(live_path.startswith(f"{path}/") for live_path in live_paths):
                    yield from find_orphans(
                        path,
                        {
                            live_path
                            for live_path in live_paths
                            if live_path.startswith(path)
                        },
                    )
                elif path not in live_paths and not name.startswith("_"):
                    yield path

        orphan_paths = []
        for table in (
            Table(name, {}) for name in files.children(self.spark, self.folder)
        ):
            if (manifest := self._contents(table)).number:
                live_paths = {self._path(table, path) for path in manifest.paths}
                orphan_paths += find_orphans(self._path(table), live_paths)
        return orphan_paths

    def _settled_additions(self, table: Table) -> dict[str, str]:
        """Return the directory of each increment that can no longer be replayed after a failure."""
        load_dirs = self._contents(table).loads
        parts = {
            load_id: part
            for load_id in load_dirs
            if (part := _parse_load_id(load_id)[1])
        }
        sorted_parts = sorted(parts.values(), key=lambda part: (len(part), part))
        latest_parts = {
            part.partition(" #")[0]: part for part in sorted_parts if " #" in part
        }
        return {
            load_id: load_dirs[load_id]
            for load_id, part in parts.items()
            if part not in latest_parts.values()
        }

    def _gather(self, table: Table, load_dirs: Mapping[str, str]) -> None:
        if load_dirs:
            df = self._scan(table, load_dirs.values()).drop(DIGEST_COLUMN, "load_id")
            df = deduplicate_per_batch(table, df) if table.key else df
            new_loads, _ = self._write(
                table, _with_part_load_id(table, df, f"compacted {uuid.uuid4().hex}")
            )
            self._switch(
                table, new_loads, set(load_dirs), copied=set(load_dirs.values())
            )

    def _write(self, table: Table, df: DataFrame) -> tuple[dict[str, str], int]:
        """Write `df` to new directories and return each load's directory and the row count.

        Rows with a known constant `load_id` go directly to its partition, avoiding a sort by load.
        """
        constant_load_id = df.schema["load_id"].metadata.get(_ONLY_VALUE)
        partition_cols = ["load_id"] if constant_load_id is None else []
        output_df = df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in table.stored_columns.items()
            ),
            *(
                f"IF({col} = '', '{_EMPTY_NAME_PLACEHOLDER}', url_encode({col})) AS {col}"
                for col in partition_cols
            ),
        )
        if table.key:
            output_df = with_sql_columns(
                output_df, **{DIGEST_COLUMN: content_digest_expr(table.stored_columns)}
            )
        observation = Observation()
        output_df = output_df.observe(observation, F.expr("count(1) AS n_rows"))
        if table.sorted_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, table.sorted_by)
        output_dir = f"rows/write={uuid.uuid4().hex}"
        if constant_load_id is not None:
            output_dir = f"{output_dir}/load_id={_encode(constant_load_id)}"
            output_df.write.parquet(self._path(table, output_dir))
            n_rows = observation.get["n_rows"]
            return {constant_load_id: output_dir} if n_rows else {}, n_rows
        output_df.write.partitionBy("load_id").parquet(self._path(table, output_dir))
        new_loads = {
            _decode_folder_name(name.removeprefix("load_id=")): f"{output_dir}/{name}"
            for name in files.children(self.spark, self._path(table, output_dir))
            if name.startswith("load_id=")
        }
        return new_loads, observation.get["n_rows"] if new_loads else 0

    def _switch(
        self,
        table: Table,
        new_loads: dict[str, str],
        removed_ids: set[str],
        copied: Iterable[str] = (),
    ) -> None:
        """Commit the next manifest, retrying from the latest one if another job commits first.

        The loads in `removed_ids` must still exist and the `copied` directories still be current.
        Otherwise rows that the other job moved or deleted would be duplicated or restored.
        """
        while True:
            old_manifest = self._contents(table)
            if (
                removed_ids - old_manifest.loads.keys()
                or not old_manifest.paths.issuperset(copied)
            ):
                raise ConcurrentModificationError(
                    f"Another job has changed {table.name}; run this one again."
                )
            retained_loads = {
                load_id: load_dir
                for load_id, load_dir in old_manifest.loads.items()
                if load_id not in removed_ids
            }
            load_dirs = retained_loads | new_loads
            if load_dirs == old_manifest.loads:
                return
            may_have_duplicates = table.key and len(load_dirs) > 1
            superseded_dir = (
                self._settle(table, old_manifest, load_dirs)
                if may_have_duplicates
                else None
            )
            new_manifest = _Manifest(old_manifest.number + 1, load_dirs, superseded_dir)
            with suppress(FileExistsError):
                manifest_json = json.dumps(asdict(new_manifest), indent=1)
                files.publish_text(
                    self.spark, self._path(table, new_manifest.file_name), manifest_json
                )
                self._tidy(table, old_manifest, new_manifest)
                return

    def _settle(
        self, table: Table, old_manifest: _Manifest, load_dirs: Mapping[str, str]
    ) -> str:
        """Write the superseded keys, recomputing only those found in added or removed loads."""
        changed_dirs = set(old_manifest.loads.values()) ^ set(load_dirs.values())
        affected_keys_df = self._scan(table, changed_dirs).select(table.key)
        df = self._scan(table, load_dirs.values())
        superseded_df = find_superseded_versions(
            df, table.key, table.precedence, affected_keys_df
        )
        if old_manifest.superseded:
            superseded_df = superseded_df.union(
                self._superseded(table, old_manifest).join(
                    affected_keys_df, table.key, "anti"
                )
            )
        output_dir = f"superseded/{uuid.uuid4().hex}"
        superseded_df.hint("rebalance").write.parquet(self._path(table, output_dir))
        return output_dir

    def _tidy(
        self, table: Table, old_manifest: _Manifest, new_manifest: _Manifest
    ) -> None:
        """Delete this instance's expired files so long-running streams don't accumulate them."""
        now = time.monotonic()
        with self._tidying:
            self._own_paths |= {
                self._path(table, path)
                for path in new_manifest.paths - old_manifest.paths
            }
            replaced_paths = {
                self._path(table, path)
                for path in old_manifest.paths - new_manifest.paths
            }
            self._replaced += ((now, path) for path in replaced_paths & self._own_paths)
            self._own_paths -= replaced_paths
            while self._replaced and self._replaced[0][0] + GRACE_SECONDS <= now:
                files.delete_path(self.spark, self._replaced.popleft()[1])

    def _contents(self, table: Table) -> _Manifest:
        names = files.children(self.spark, self._path(table))
        if latest_file := max(
            filter(_MANIFEST_FILE_PATTERN.fullmatch, names), default=None
        ):
            return _Manifest(
                **json.loads(
                    files.read_text(self.spark, self._path(table, latest_file))
                )
            )
        if any(name.startswith("load_id=") for name in names):
            raise ValueError(
                f"{self._path(table)} has the layout of version 0.1; load it anew."
            )
        return _Manifest()

    def _scan(self, table: Table, load_dirs: Iterable[str]) -> DataFrame:
        columns = {**table.stored_columns, DIGEST_COLUMN: "bigint", "load_id": "string"}
        paths = [self._path(table, load_dir) for load_dir in load_dirs]
        if not paths:
            return create_literal_df(self.spark, columns).limit(0)
        reader = self.spark.read.schema(to_ddl(columns | {"write": "string"}))
        df = (
            reader.option("basePath", self._path(table, "rows"))
            .parquet(*paths)
            .drop("write")
        )
        # Decode only when needed: it has a per-row cost, and most rows have plain load IDs.
        is_encoded = " OR ".join(
            f"contains(load_id, '{char}')"
            for char in ("%", "+", _EMPTY_NAME_PLACEHOLDER)
        )
        decoded_expr = f"url_decode(replace(load_id, '{_EMPTY_NAME_PLACEHOLDER}'))"
        return with_sql_columns(
            df, load_id=f"IF({is_encoded}, {decoded_expr}, load_id)"
        )

    def _superseded(self, table: Table, manifest: _Manifest) -> DataFrame:
        reader = self.spark.read.schema(
            f"{table.key} {table.columns[table.key]}, load_id string"
        )
        return reader.parquet(self._path(table, manifest.superseded))

    def _path(self, table: Table, *segments: str) -> str:
        return "/".join([self.folder, table.name, *segments])


def _drop_superseded_rows(
    df: DataFrame, superseded_df: DataFrame, key: str
) -> DataFrame:
    """Drop superseded rows. Even if there are many, rows with unaffected keys are not shuffled."""
    join_keys = [key, "load_id"]
    if is_broadcastable(superseded_df):
        return df.join(F.broadcast(superseded_df), join_keys, "anti")
    candidates_df, unaffected_df = split_by_keys(df, superseded_df.select(key))
    return unaffected_df.unionByName(
        candidates_df.join(superseded_df, join_keys, "anti")
    )


def _with_part_load_id(table: Table, df: DataFrame, part: str) -> DataFrame:
    """Add a `load_id` column built from each row's batch and the part name."""
    batch_expr = "batch_id" if "batch_id" in table.columns else literal(FULL_LOAD)
    return with_sql_columns(
        df, load_id=f"concat({batch_expr}, {literal(_PART_SEPARATOR + part)})"
    )


def _parse_load_id(load_id: str) -> tuple[str, str | None]:
    """Split a load ID into its batch ID and part name (None unless it is an increment)."""
    batch_id, separator, part = load_id.rpartition(_PART_SEPARATOR)
    return (batch_id, part) if separator else (load_id, None)


def deduplicate_per_batch(table: Table, df: DataFrame, n_rows: int = 0) -> DataFrame:
    """Keep the highest-precedence row for each key within each batch.

    Pass `n_rows` if `df` is materialized, so that large inputs shuffle only duplicate keys.
    """
    spark = df.sparkSession
    partition_cols = ["batch_id"] if "batch_id" in table.columns else []
    if n_rows <= get_min_slice_rows(spark) * spark.sparkContext.defaultParallelism:
        return deduplicate_by_key(df, table.key, table.precedence, partition_cols)
    candidates_df, unique_df = split_duplicate_candidates(df, table.key)
    return unique_df.unionByName(
        deduplicate_by_key(candidates_df, table.key, table.precedence, partition_cols)
    )


def _encode(load_id: str) -> str:
    """Encode a load ID to match the directory name from `url_encode` and a partitioned write."""
    return (
        quote(quote_plus(load_id, "*").replace("~", "%7E"), "+")
        or _EMPTY_NAME_PLACEHOLDER
    )


def _decode_folder_name(folder_name: str) -> str:
    return unquote_plus(unquote(folder_name).replace(_EMPTY_NAME_PLACEHOLDER, ""))

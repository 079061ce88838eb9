"""Trigger and checkpoint configuration for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hangarworks.session import temporary_settings
from hangarworks.sources.files import ensure_folder


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch. After a failure, Spark replays it with the same rows and batch number."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def name(self) -> str:
        """The output partition name, unique to this micro-batch and stable across retries."""
        return f"stream {self.stream_id} #{self.number}"


@dataclass(frozen=True)
class Schedule:
    """Trigger every `interval` (e.g. '1 minute') or, if unset, process available files and stop.

    Restarting with the same `checkpoint_folder`, on shared storage, resumes the stream.
    `state_partitions` defaults to the shuffle partition count and is fixed on the first start.
    Each state partition adds overhead to every micro-batch, so about one per core is best.
    """

    checkpoint_folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query in output mode `mode` that calls `process_batch` on each micro-batch."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            process_batch(MicroBatch(batch_df, stream_id, batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(handle_batch)
            .outputMode(mode)
            .option("checkpointLocation", self.checkpoint_folder)
            .trigger(**trigger)
        )
        if not self.state_partitions or mode == "append":
            return writer.start()
        shuffle_settings = {"spark.sql.shuffle.partitions": str(self.state_partitions)}
        with temporary_settings(stream_df.sparkSession, shuffle_settings):
            return writer.start()


class ChainedQueries:
    """Two chained queries: one transforms each micro-batch and the other aggregates its output.

    Joins inside a stateful query cannot be sampled for hot keys, but a micro-batch is a static
    DataFrame and can. Intermediate rows (`findings`) are staged next to the checkpoints and
    deduplicated, so retries are idempotent. A batch completes only once it has been aggregated.
    """

    def __init__(self, stream_df: DataFrame, schedule: Schedule, schema: str):
        self._arriving = stream_df
        self._schedule = schedule
        self._folder = f"{schedule.checkpoint_folder}/findings"
        self._queries: list[StreamingQuery] = []
        ensure_folder(stream_df.sparkSession, self._folder)
        reader = stream_df.sparkSession.readStream.schema(schema)
        self.findings = reader.parquet(self._folder).dropDuplicates()

    def start(
        self,
        transform_batch: Callable[[MicroBatch], DataFrame],
        aggregate_df: DataFrame,
        publish: Callable[[MicroBatch], None],
        mode: str,
    ) -> Self:
        """Start both queries. `aggregate_df` aggregates the `findings` from `transform_batch`."""
        checkpoint_root = self._schedule.checkpoint_folder
        poll_interval = "1 second" if self._schedule.interval else "100 milliseconds"
        aggregate_schedule = replace(
            self._schedule,
            checkpoint_folder=f"{checkpoint_root}/totals",
            interval=poll_interval,
        )
        aggregate_query = aggregate_schedule.start(aggregate_df, publish, mode)

        def stage_batch(batch: MicroBatch) -> None:
            transform_batch(batch).distinct().write.parquet(self._folder, mode="append")
            aggregate_query.processAllAvailable()

        transform_schedule = replace(
            self._schedule, checkpoint_folder=f"{checkpoint_root}/pieces"
        )
        self._queries = [aggregate_query]
        try:
            self._queries.insert(
                0, transform_schedule.start(self._arriving, stage_batch)
            )
        except Exception:
            self.stop()
            raise
        return self

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        """Wait for the upstream query. Once it terminates, drain and stop the downstream query."""
        try:
            terminated = self._queries[0].awaitTermination(timeout)
            if not self._queries[0].isActive:
                self._queries[1].processAllAvailable()
            return terminated
        finally:
            if not self._queries[0].isActive:
                self.stop()

    def stop(self) -> None:
        """Stop both queries."""
        for query in self._queries:
            query.stop()

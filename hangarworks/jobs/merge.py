"""Merge batches of re-extracted events into the event fact table, and roll them back.

Each batch is stored as separate loads, and the warehouse exposes the latest version of each event.
Batches can therefore arrive in any order, and historical rows are never rewritten.
"""

from pyspark.sql import DataFrame

from hangarworks.ingest.events import validate_events
from hangarworks.jobs.load import LoadRun, refresh_calendar
from hangarworks.operators.frames import with_sql_columns
from hangarworks.operators.lineage import materialize_with_metrics
from hangarworks.operators.lookup import join_lookup
from hangarworks.operators.rules import filter_accepted
from hangarworks.sources.tables import LOADED_TABLES, MERGED_RECORDS
from hangarworks.sources.warehouse import Warehouse


def merge_event_updates(
    warehouse: Warehouse, updates_df: DataFrame, aliases_df: DataFrame
) -> DataFrame:
    """Merge raw re-extracts, each under its `batch_id`, and return the accepted versions.

    Rejects and quality metrics are recorded per batch. Previously merged records are skipped, so
    a batch can be merged again, even with additional records. Record digests are written last as
    the commit step; until then the merge is incomplete and the next merge overwrites it.
    """
    hashed_df = with_sql_columns(
        updates_df, record_digest="unhex(md5(to_json(struct(*))))"
    )
    previous_load_ids = warehouse.loads(MERGED_RECORDS)
    if previous_load_ids:
        known_digests_df = warehouse.read(MERGED_RECORDS).selectExpr(
            "record_digest", "true AS is_known"
        )
        flagged_df = join_lookup(
            hashed_df, known_digests_df, "record_digest", like=hashed_df
        )
    else:
        flagged_df = with_sql_columns(hashed_df, is_known="false")
    is_new = "is_known IS NOT TRUE"
    validated_df, metrics = materialize_with_metrics(
        validate_events(
            flagged_df, warehouse, aliases_df, carry=["record_digest", "is_known"]
        ),
        n_new=f"count_if({is_new})",
    )
    if metrics["n_new"]:
        merge_number = 1 + max(
            (int(load_id.rpartition("#")[2]) for load_id in previous_load_ids),
            default=0,
        )
        part = f"merge #{merge_number}"
        with LoadRun(warehouse, part=part) as load_run:
            load_run.store("events", validated_df.filter(is_new), stored=True)
        new_records_df = (
            validated_df.filter(is_new).select(*MERGED_RECORDS.columns).distinct()
        )
        warehouse.add(MERGED_RECORDS, new_records_df, part)
    return filter_accepted(validated_df).drop("record_digest", "is_known")


def rollback_batch(warehouse: Warehouse, batch_id: str) -> None:
    """Delete everything that merges and streams have appended under a batch id.

    Superseded versions become current again without reloading any raw extract. Rerun to complete
    an interrupted rollback. Afterwards the batch can be merged again.
    """
    for table in (MERGED_RECORDS, *LOADED_TABLES):
        if "batch_id" in table.columns:
            warehouse.clear(table, set(warehouse.loads(table, batch_id)) - {batch_id})
    refresh_calendar(warehouse)

"""Reprocess quarantined events after the base alias mapping or a register has been extended."""

import uuid

from pyspark.sql import DataFrame

from hangarworks.functions.text import is_in
from hangarworks.ingest.events import validate_events
from hangarworks.jobs.load import build_quarantine_rows, refresh_calendar
from hangarworks.operators.lineage import materialize_with_metrics
from hangarworks.operators.rules import filter_accepted
from hangarworks.sources.extracts import EVENT_FIELDS, MALFORMED_CSV_RULE
from hangarworks.sources.tables import FACT_EVENTS, QUARANTINE
from hangarworks.sources.warehouse import Warehouse, deduplicate_per_batch

# Malformed CSV records have no parsed fields to revalidate.
_IS_REPLAYABLE = (
    f"source_table = 'events' AND rule_broken != '{MALFORMED_CSV_RULE.name}'"
)


def replay_quarantined_events(warehouse: Warehouse, aliases_df: DataFrame) -> int:
    """Revalidate quarantined events from their raw JSON and return the number recovered.

    Recovered events are merged into the fact table. The rest stay quarantined under the first
    rule they now fail. The fact table is written before the quarantine, so a failure between the
    writes loses no data. Only quarantine loads with a changed validation result are rewritten.
    """
    audit_columns = [*QUARANTINE.stamps, "load_id"]
    record_schema = ", ".join(f"{name} string" for name in EVENT_FIELDS)
    quarantined_df = (
        warehouse.stored_rows(QUARANTINE)
        .filter(_IS_REPLAYABLE)
        .selectExpr("*", f"from_json(raw_row_json, '{record_schema}') AS record")
        .selectExpr(
            "record.*", "batch_id", "rule_broken AS former_rule", *audit_columns
        )
    )
    validated_df, metrics = materialize_with_metrics(
        validate_events(
            quarantined_df, warehouse, aliases_df, carry=["former_rule", *audit_columns]
        ),
        n_recovered="count_if(rule_broken IS NULL)",
    )
    if metrics["n_recovered"]:
        accepted_df = filter_accepted(validated_df).select(*FACT_EVENTS.columns)
        recovered_df = deduplicate_per_batch(
            FACT_EVENTS, accepted_df, metrics["n_recovered"]
        )
        warehouse.add(FACT_EVENTS, recovered_df, f"replay {uuid.uuid4().hex}")
        refresh_calendar(warehouse)
    changed_loads_df = (
        validated_df.filter("NOT rule_broken <=> former_rule")
        .select("load_id")
        .distinct()
    )
    if load_ids := [row.load_id for row in changed_loads_df.collect()]:
        skipped_df = warehouse.stored_rows(QUARANTINE, load_ids).filter(
            f"NOT ({_IS_REPLAYABLE})"
        )
        rejected_df = build_quarantine_rows(
            "events", validated_df.filter(is_in("load_id", load_ids)), *audit_columns
        )
        warehouse.replace_loads(
            QUARANTINE, skipped_df.unionByName(rejected_df), load_ids
        )
    return metrics["n_recovered"]

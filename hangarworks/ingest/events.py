"""Validation of maintenance events and deduplication to each event's latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hangarworks.domain import (
    EVENT_TYPES,
    FULL_HISTORY_BATCH,
    LONG_REPAIR_HOURS,
    PRIORITY_CODES,
    STATUSES,
)
from hangarworks.functions.dates import date_key, hours_between
from hangarworks.functions.parsing import parse_flag, parse_number, parse_time
from hangarworks.functions.text import is_blank, literal, is_in
from hangarworks.ingest.lookups import with_aircraft_known, with_canonical_base
from hangarworks.operators.dedupe import deduplicate_by_key
from hangarworks.operators.lookup import flag_known_keys
from hangarworks.operators.rules import ValidationRule, with_parsed_columns
from hangarworks.sources.extracts import EVENT_FIELDS, apply_extract_rules
from hangarworks.sources.fleet import FleetSource
from hangarworks.sources.tables import FACT_EVENTS

EVENT_RULES = (
    ValidationRule("missing_event_id", "event_id", "event_id IS NOT NULL"),
    ValidationRule("unparseable_date", "opened_at", "parsed_opened_at IS NOT NULL"),
    ValidationRule(
        "unparseable_date",
        "closed_at",
        f"parsed_closed_at IS NOT NULL OR {is_blank('closed_at')}",
    ),
    ValidationRule("orphan_aircraft_reference", "aircraft_tail", "aircraft_known"),
    ValidationRule("orphan_component_reference", "component_id", "component_known"),
    ValidationRule("unknown_base_code", "base_code", "canonical_base IS NOT NULL"),
    ValidationRule(
        "negative_hours_since_overhaul",
        "hours_since_overhaul",
        "parsed_hours_since_overhaul >= 0",
    ),
    ValidationRule(
        "closed_before_opened",
        "closed_at",
        "coalesce(parsed_closed_at >= parsed_opened_at, true)",
    ),
    ValidationRule(
        "invalid_event_type", "event_type", is_in("event_type", EVENT_TYPES)
    ),
    ValidationRule("invalid_status", "status", is_in("status", STATUSES)),
)

# Maps a column to the tiebreak column that determines it: versions tied on one match on the other.
_TIEBREAK_DEPENDENCIES = {
    "duration_hours": "closed_at",
    "exceeds_48h": "closed_at",
    "record_loaded_at": "event_id",
}


def validate_events(
    raw_df: DataFrame,
    fleet: FleetSource,
    aliases: DataFrame,
    batch_id: str = FULL_HISTORY_BATCH,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Validate raw events against the fleet dimensions and the base alias crosswalk.

    Returns the fact table's columns plus the `carry` columns passed through from `raw_df`, which
    may be scanned more than once. An existing `batch_id` is preserved. Unparseable optional values
    become null without rejecting the row. `duration_hours` is recomputed from `opened_at` and
    `closed_at`, because the source column of that name holds booked labour hours.
    """
    df = with_parsed_columns(
        raw_df,
        opened_at=parse_time,
        closed_at=parse_time,
        record_loaded_at=parse_time,
        hours_since_overhaul=parse_number,
        component_age_hours=parse_number,
        staffing_level=parse_number,
        parts_backorder=parse_flag,
    )
    component_ids = fleet.components().select("component_id")
    df = with_aircraft_known(
        with_canonical_base(df, aliases, raw_df), fleet.aircraft(), raw_df
    )
    duration = hours_between("parsed_opened_at", "parsed_closed_at")
    source_batch_id = "batch_id" if "batch_id" in raw_df.columns else "NULL"
    return apply_extract_rules(
        flag_known_keys(df, component_ids, "component_known", source=raw_df),
        EVENT_RULES,
        EVENT_FIELDS,
        output=[
            "event_id",
            "component_id",
            "aircraft_tail",
            "canonical_base AS base_code",
            f"{date_key('parsed_opened_at')} AS date_id",
            "event_type",
            f"IF({is_in('priority_code', PRIORITY_CODES)}, priority_code, NULL) AS priority_code",
            "status",
            "parsed_opened_at AS opened_at",
            "parsed_closed_at AS closed_at",
            "parsed_hours_since_overhaul AS hours_since_overhaul",
            "parsed_component_age_hours AS component_age_hours",
            f"{duration} AS duration_hours",
            "parsed_staffing_level AS staffing_level",
            "parsed_parts_backorder AS parts_backorder",
            "technician_id",
            "notes",
            "parsed_record_loaded_at AS record_loaded_at",
            f"CAST({duration} > {LONG_REPAIR_HOURS} AS int) AS exceeds_48h",
            f"coalesce({source_batch_id}, {literal(batch_id)}) AS batch_id",
            *carry,
        ],
    )


def get_latest_versions(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the requested columns for the latest version of each accepted event.

    Ties are broken in column order, so columns after the last requested one cannot affect
    the result. Pruning them keeps the free-text notes out of most scans and shuffles.
    """
    fact_cols = list(FACT_EVENTS.columns)
    tiebreak_cols = fact_cols[
        : 1
        + max(
            fact_cols.index(_TIEBREAK_DEPENDENCIES.get(name, name)) for name in columns
        )
    ]
    required_cols = dict.fromkeys([*tiebreak_cols, "record_loaded_at", *columns])
    latest = deduplicate_by_key(
        versions.selectExpr(*required_cols), FACT_EVENTS.key, FACT_EVENTS.precedence
    )
    return latest.selectExpr(*columns)

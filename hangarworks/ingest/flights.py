"""Validation of monthly flight-hour records."""

from pyspark.sql import DataFrame

from hangarworks.domain import FULL_HISTORY_BATCH
from hangarworks.functions.dates import date_from_epoch_millis
from hangarworks.functions.text import literal
from hangarworks.ingest.lookups import with_aircraft_known
from hangarworks.operators.frames import with_sql_columns
from hangarworks.operators.rules import ValidationRule, apply_rules, json_object_expr
from hangarworks.sources.fleet import FleetSource
from hangarworks.sources.flight_files import RECORD_FIELDS, parse_flight_records

FLIGHT_RULES = (
    ValidationRule("malformed_json", "file_name", "record_number > 0"),
    ValidationRule("orphan_aircraft_reference", "aircraft_tail", "aircraft_known"),
    ValidationRule(
        "negative_flight_hours",
        "flight_hours",
        "flight_hours >= 0",
        "string(flight_hours)",
    ),
    ValidationRule(
        "unparseable_date",
        "month_start",
        "month_date IS NOT NULL",
        "string(month_start)",
    ),
)


def validate_flights(
    files: DataFrame, fleet: FleetSource, batch_id: str = FULL_HISTORY_BATCH
) -> DataFrame:
    """Validate every record in the export files; a malformed file counts as one rejected record.

    Returns the fact table's columns plus the source location: `file_name` and `record_number`.
    """
    records = with_sql_columns(
        parse_flight_records(files), month_date=date_from_epoch_millis("month_start")
    )
    return apply_rules(
        with_aircraft_known(records, fleet.aircraft(), like=None),
        FLIGHT_RULES,
        key="aircraft_tail",
        raw_json=_raw_json(),
        output=[
            "aircraft_tail",
            "month_date AS month_start",
            "flight_hours",
            f"{literal(batch_id)} AS batch_id",
            "file_name",
            "record_number",
        ],
    )


def _raw_json() -> str:
    """Build JSON from a record's raw fields (null if missing) or a malformed file's full text."""
    null_defaults = ", ".join(f"'{name}', NULL" for name in RECORD_FIELDS)
    raw_fields = "coalesce(try_cast(element AS map<string, variant>), map())"
    record_json = f"to_json(map_zip_with(map({null_defaults}), {raw_fields}, (name, absent, value) -> value))"
    file_json = json_object_expr(["file_name", "damaged_text AS json_text"])
    return f"IF(record_number > 0, {record_json}, {file_json})"

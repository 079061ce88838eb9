"""Validation of the aircraft and component registers."""

from pyspark.sql import DataFrame

from hangarworks.domain import COMPONENT_CLASSES, FULL_HISTORY_BATCH
from hangarworks.functions.parsing import parse_date, parse_number
from hangarworks.functions.text import literal, is_in
from hangarworks.ingest.lookups import with_aircraft_known
from hangarworks.operators.lookup import join_lookup
from hangarworks.operators.rules import ValidationRule, with_parsed_columns
from hangarworks.sources.extracts import (
    AIRCRAFT_FIELDS,
    COMPONENT_FIELDS,
    apply_extract_rules,
)

AIRCRAFT_RULES = (
    ValidationRule(
        "missing_aircraft_tail", "aircraft_tail", "aircraft_tail IS NOT NULL"
    ),
    ValidationRule(
        "unparseable_date",
        "entered_service_date",
        "parsed_entered_service_date IS NOT NULL",
    ),
    ValidationRule("unknown_base_code", "base_code", "base_known"),
)
COMPONENT_RULES = (
    ValidationRule("missing_component_id", "component_id", "component_id IS NOT NULL"),
    ValidationRule(
        "invalid_component_class",
        "component_class",
        is_in("component_class", COMPONENT_CLASSES),
    ),
    ValidationRule("orphan_aircraft_reference", "aircraft_tail", "aircraft_known"),
    ValidationRule(
        "unparseable_date", "install_date", "parsed_install_date IS NOT NULL"
    ),
)


def validate_aircraft(
    raw_df: DataFrame, bases_df: DataFrame, batch_id: str = FULL_HISTORY_BATCH
) -> DataFrame:
    """Validate the aircraft register. Each home base must exactly match a known base code."""
    parsed_df = with_parsed_columns(
        raw_df, entered_service_date=parse_date, monthly_flight_hours=parse_number
    )
    return apply_extract_rules(
        join_lookup(
            parsed_df,
            bases_df.selectExpr("base_code", "true AS base_known"),
            "base_code",
            like=raw_df,
        ),
        AIRCRAFT_RULES,
        AIRCRAFT_FIELDS,
        output=[
            "aircraft_tail",
            "base_code",
            "model",
            "parsed_entered_service_date AS entered_service_date",
            "parsed_monthly_flight_hours AS monthly_flight_hours",
            f"{literal(batch_id)} AS batch_id",
        ],
    )


def validate_components(
    raw_df: DataFrame, aircraft_df: DataFrame, batch_id: str = FULL_HISTORY_BATCH
) -> DataFrame:
    """Validate the component register against the aircraft dimension."""
    return apply_extract_rules(
        with_aircraft_known(
            with_parsed_columns(raw_df, install_date=parse_date),
            aircraft_df,
            like=raw_df,
        ),
        COMPONENT_RULES,
        COMPONENT_FIELDS,
        output=[
            "component_id",
            "aircraft_tail",
            "component_class",
            "parsed_install_date AS install_date",
            f"{literal(batch_id)} AS batch_id",
        ],
    )

"""Validation of weekly stock lines."""

from pyspark.sql import DataFrame

from hangarworks.domain import FULL_HISTORY_BATCH
from hangarworks.functions.parsing import parse_integer, parse_us_date
from hangarworks.functions.text import literal
from hangarworks.ingest.lookups import with_canonical_base
from hangarworks.operators.frames import with_sql_columns
from hangarworks.operators.rules import ValidationRule, apply_rules, json_object_expr
from hangarworks.sources.stock_lines import FIELD_WIDTHS, parse_stock_lines

INVENTORY_RULES = (
    ValidationRule("unknown_base_code", "base_code", "canonical_base IS NOT NULL"),
    ValidationRule("unparseable_date", "snapshot_date", "counted_on IS NOT NULL"),
    ValidationRule(
        "non_numeric_quantity",
        "qty_available/qty_backorder",
        "available IS NOT NULL AND backordered IS NOT NULL",
        "concat(qty_available, '/', qty_backorder)",
    ),
)


def validate_inventory(
    lines: DataFrame, aliases: DataFrame, batch_id: str = FULL_HISTORY_BATCH
) -> DataFrame:
    """Validate every non-blank line. Unknown categories and negative quantities are allowed."""
    parsed_df = with_sql_columns(
        parse_stock_lines(lines),
        counted_on=parse_us_date("snapshot_date"),
        available=parse_integer("qty_available"),
        backordered=parse_integer("qty_backorder"),
    )
    return apply_rules(
        with_canonical_base(parsed_df, aliases, like=parsed_df),
        INVENTORY_RULES,
        key="base_code",
        raw_json=json_object_expr([*FIELD_WIDTHS, "line_text"]),
        output=[
            "canonical_base AS base_code",
            "counted_on AS snapshot_date",
            "part_category",
            "available AS qty_available",
            "backordered AS qty_backorder",
            f"{literal(batch_id)} AS batch_id",
        ],
    )

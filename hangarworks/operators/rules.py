"""Ordered validation rules that check each record once and report the first failure."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hangarworks.functions.text import string_literals, trimmed

ERROR_COLUMNS = ("record_key", "rule_broken", "bad_field", "bad_value", "raw_row_json")


@dataclass(frozen=True)
class ValidationRule:
    """A SQL predicate (`holds`) that a record must satisfy. A null result counts as a failure.

    Rejected records report the value of `field`, or of the `shown` expression if provided.
    """

    name: str
    field: str
    holds: str
    shown: str | None = None


def with_parsed_columns(df: DataFrame, /, **parsers: Callable[[str], str]) -> DataFrame:
    """Add `parsed_<column>` for each named string column, keeping the raw value for quarantine.

    Trimming is a separate projection because a parser references its input several times.
    """
    trim_exprs = [f"{trimmed(name)} AS trimmed_{name}" for name in parsers]
    parse_exprs = [
        f"{parse(f'trimmed_{name}')} AS parsed_{name}"
        for name, parse in parsers.items()
    ]
    return df.selectExpr("*", *trim_exprs).selectExpr(*df.columns, *parse_exprs)


def json_object_expr(fields: Sequence[str]) -> str:
    """Return a SQL expression that serializes columns to a JSON object, including null fields."""
    return f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'false'))"


def apply_rules(
    df: DataFrame,
    rules: Sequence[ValidationRule],
    *,
    key: str,
    raw_json: str,
    output: Sequence[str],
) -> DataFrame:
    """Validate each row and select `output` plus the error columns, which are null if it passes."""
    when_clauses = (
        f"WHEN ({rule.holds}) IS NOT TRUE THEN {i}" for i, rule in enumerate(rules, 1)
    )
    validated_df = df.selectExpr(
        "*", f"CASE {' '.join(when_clauses)} END AS rule_number"
    )
    return validated_df.selectExpr(
        *output,
        f"IF(rule_number IS NULL, NULL, {key}) AS record_key",
        f"elt(rule_number, {string_literals(rule.name for rule in rules)}) AS rule_broken",
        f"elt(rule_number, {string_literals(rule.field for rule in rules)}) AS bad_field",
        f"elt(rule_number, {', '.join(rule.shown or rule.field for rule in rules)}) AS bad_value",
        f"IF(rule_number IS NULL, NULL, {raw_json}) AS raw_row_json",
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows from `apply_rules` that passed validation, without the error columns."""
    return validated_df.filter("rule_broken IS NULL").drop(*ERROR_COLUMNS)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows from `apply_rules` that failed validation."""
    return validated_df.filter("rule_broken IS NOT NULL")

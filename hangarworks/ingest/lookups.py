"""Lookup joins for validation. Unmatched rows are kept so that rules can be evaluated in order.

`like` is a cheap-to-scan proxy for the input, used to detect skewed join keys (see `join_lookup`).
"""

from pyspark.sql import DataFrame

from hangarworks.functions.text import trimmed
from hangarworks.operators.lookup import join_lookup


def with_canonical_base(
    df: DataFrame, aliases: DataFrame, like: DataFrame
) -> DataFrame:
    """Add `canonical_base` by looking up `base_code` in `aliases`, ignoring case and padding."""
    join_key_expr = f"lower({trimmed('base_code')}) AS spelling"
    lookup_df = aliases.selectExpr("spelling", "base_code AS canonical_base")
    keyed_df = df.selectExpr("*", join_key_expr)
    return join_lookup(
        keyed_df, lookup_df, "spelling", like=like.selectExpr(join_key_expr)
    )


def with_aircraft_known(
    df: DataFrame, aircraft: DataFrame, like: DataFrame | None
) -> DataFrame:
    """Add `aircraft_known`: true if `aircraft_tail` is in the aircraft dimension, else null."""
    lookup_df = aircraft.selectExpr("aircraft_tail", "true AS aircraft_known")
    return join_lookup(df, lookup_df, "aircraft_tail", like=like)

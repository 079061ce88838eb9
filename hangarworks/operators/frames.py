"""Helper functions for building DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarworks.session import estimate_task_count


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a small DataFrame from dicts, inlined in the plan to avoid starting Python workers."""
    rows_json = F.lit(json.dumps(list(rows), default=str))
    parsed = F.from_json(rows_json, f"array<struct<{to_ddl(columns)}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def summarize(
    rows: DataFrame, by: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Group by SQL expressions and compute the named SQL aggregates."""
    agg_exprs = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return rows.groupBy(*map(F.expr, by)).agg(*agg_exprs)


def sketch(rows: DataFrame, by: Sequence[str] = (), /, **aggregates: str) -> DataFrame:
    """Run `summarize` for sketch aggregates whose partial results take many kilobytes each.

    A single task merges all of a group's sketches, so the input is coalesced to produce one sketch
    per core rather than one per file split.
    """
    return summarize(
        rows.coalesce(estimate_task_count(rows.sparkSession)), by, **aggregates
    )


def with_sql_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace the named columns, each given as a SQL expression."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})

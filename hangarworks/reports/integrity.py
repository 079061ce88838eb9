"""Checks for the star schema's primary and foreign keys, which Parquet does not enforce."""

from functools import reduce

from pyspark.sql import DataFrame

from hangarworks.operators.frames import summarize
from hangarworks.sources import tables
from hangarworks.sources.tables import Table
from hangarworks.sources.warehouse import Warehouse

# Maps each foreign key column to the dimension table it references.
_DIMENSIONS = {
    "base_code": tables.DIM_BASE,
    "aircraft_tail": tables.DIM_AIRCRAFT,
    "component_id": tables.DIM_COMPONENT,
    "date_id": tables.DIM_DATE,
}
_PRIMARY_KEYS = {
    **{table: column for column, table in _DIMENSIONS.items()},
    tables.FACT_EVENTS: "event_id",
    tables.FACT_FLIGHT_HOURS: "id",
    tables.FACT_INVENTORY: "id",
    tables.QUARANTINE: "quarantine_id",
}
_FOREIGN_KEYS = {
    tables.DIM_AIRCRAFT: ("base_code",),
    tables.DIM_COMPONENT: ("aircraft_tail",),
    tables.FACT_EVENTS: tuple(_DIMENSIONS),
    tables.FACT_FLIGHT_HOURS: ("aircraft_tail",),
    tables.FACT_INVENTORY: ("base_code",),
}


def audit_integrity(warehouse: Warehouse) -> DataFrame:
    """Return the row count and violation count for each primary and foreign key.

    Nulls and duplicates violate a primary key; nulls and values missing from the dimension
    violate a foreign key. Rows are aggregated by key before joining to avoid skew from hot keys.
    """

    def count_by_key(table: Table, column: str) -> DataFrame:
        return summarize(warehouse.read(table, stamps=True), [column], n="count(1)")

    def summarize_check(
        table: Table,
        column: str,
        check_kind: str,
        counts_df: DataFrame,
        violations_expr: str,
    ) -> DataFrame:
        return counts_df.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS column_name",
            f"'{check_kind}' AS check_kind",
            "coalesce(sum(n), 0) AS n_rows",
            f"coalesce(sum({violations_expr}), 0) AS n_violations",
        )

    result_dfs = [
        summarize_check(
            table, key, "key", count_by_key(table, key), f"n - int({key} IS NOT NULL)"
        )
        for table, key in _PRIMARY_KEYS.items()
    ]
    for table, columns in _FOREIGN_KEYS.items():
        for column in columns:
            dimension_keys_df = count_by_key(_DIMENSIONS[column], column).toDF(
                column, "n_known"
            )
            joined_df = count_by_key(table, column).join(
                dimension_keys_df, column, "left"
            )
            result_dfs.append(
                summarize_check(
                    table, column, "reference", joined_df, "IF(n_known > 0, 0, n)"
                )
            )
    return reduce(DataFrame.unionByName, result_dfs)

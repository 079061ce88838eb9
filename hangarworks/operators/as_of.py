"""As-of join: match each row to the latest snapshot on or before its date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hangarworks.operators.frames import with_sql_columns, summarize
from hangarworks.operators.lookup import join_lookup


def join_as_of(
    df: DataFrame, snapshots: DataFrame, by: Sequence[str], date_column: str
) -> DataFrame:
    """Add the value columns of the latest snapshot on or before each row's date, or nulls if none.

    `snapshots` must have one row per key and date. Snapshots are forward-filled over distinct
    dates only, so each window partition has one row per day and `df` itself only needs an
    equi-join. `df` is read twice, so it should be materialized.
    """
    join_keys = [*by, date_column]
    value_columns = [name for name in snapshots.columns if name not in join_keys]
    timeline_df = snapshots.selectExpr(
        *join_keys, f"struct({', '.join(value_columns)}) AS snapshot"
    ).unionByName(df.select(*join_keys).distinct(), allowMissingColumns=True)
    daily_df = summarize(timeline_df, join_keys, snapshot="max(snapshot)")
    filled_df = with_sql_columns(
        daily_df,
        snapshot=f"last(snapshot, true) OVER (PARTITION BY {', '.join(by)} ORDER BY {date_column})",
    )
    return join_lookup(
        df, filled_df.select(*join_keys, "snapshot.*"), join_keys, like=df
    )

"""Shared DataFrame helpers for the corpus operators. None shuffles a whole group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarworks.session import estimate_task_count
from hangarworks.sources.files import get_file_count_and_size, create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name`, repartitioning if it is too small to scan on every core."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    n_files, n_bytes = get_file_count_and_size(spark, path)
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = min(n_cores, n_bytes >> 20)
    n_row_groups = max(n_files, n_bytes >> 27)
    return df.repartition(n_tasks) if 2 * n_row_groups <= n_tasks else df


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame as a Parquet table in the shared scratch directory and read it back.

    Unlike a checkpoint, a table supports column pruning and gives Spark accurate size statistics.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add aggregates over rows with the same non-null key, each given as (min, max or sum, value).

    Rows are salted by `salt_columns` and only one partial aggregate per salt is merged, so a hot
    key stays distributed across all tasks. The input is read twice.
    """
    salt = F.pmod(
        F.xxhash64(*salt_columns), F.lit(estimate_task_count(df.sparkSession))
    )
    salted_df = df.withColumn("_salt", salt)
    partial_df = salted_df.groupBy(key, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    totals_df = partial_df.withColumns(
        {
            name: agg_fn(name).over(Window.partitionBy(key))
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted_df.join(totals_df, [key, "_salt"]).drop("_salt")


def with_offsets(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    **sum_columns: str,
) -> DataFrame:
    """Add an exclusive prefix sum for each of `sum_columns`, per non-null `partition_by` key.

    The first `order_by` column must be a 64-bit hash. Its leading bits split every group into even
    slices, and only the slice totals are carried between slices. The input is read twice.
    """
    n_bits = (4 * estimate_task_count(df.sparkSession)).bit_length()
    sliced_df = df.withColumn("_slice", F.shiftright(order_by[0], 64 - n_bits))
    slice_keys = [*partition_by, "_slice"]

    def sum_preceding(
        column: str, keys: Sequence[Column | str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(column).over(window) - F.col(column)

    totals_df = sliced_df.groupBy(*slice_keys).agg(
        *(F.sum(source).alias(name) for name, source in sum_columns.items())
    )
    group_keys = partition_by or [F.pmod("_slice", F.lit(1))]
    offsets_df = totals_df.withColumns(
        {name: sum_preceding(name, group_keys, ["_slice"]) for name in sum_columns}
    )
    return sliced_df.join(offsets_df, slice_keys).withColumns(
        {
            name: F.col(name) + sum_preceding(source, slice_keys, order_by)
            for name, source in sum_columns.items()
        }
    )

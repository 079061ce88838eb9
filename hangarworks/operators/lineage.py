"""Checkpoint intermediate results so they are computed once and survive executor loss."""

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate results that all executors reach: `spark.checkpoint.dir`.

    Only a local session may go without that setting; it gets a temporary folder until it ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hangarworks-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` and return a DataFrame backed by a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and evaluate the named SQL aggregates in the same pass."""
    observation = Observation()
    agg_exprs = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return materialize(rows.observe(observation, *agg_exprs)), observation.get

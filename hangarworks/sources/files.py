"""File system operations missing from the DataFrame API, for any storage that Spark supports."""

import uuid
from threading import Lock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hangarworks.operators.lineage import get_checkpoint_dir

# A local rename overwrites its target, so the existence check and rename must run under a lock.
_PUBLISH_LOCK = Lock()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or below a path and their total size in bytes."""
    fs, hadoop_path = _locate(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the URL-encoded `path` of every zero-byte file, which Spark lists but never scans."""
    binary_files = spark.read.format("binaryFile").load(path)
    jvm = spark._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        binary_files._jdf.inputFiles()
    )
    listed_paths = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    normalize_path_expr = "replace({}, ':///', ':/') AS path".format
    scanned_paths = binary_files.selectExpr(normalize_path_expr("_metadata.file_path"))
    return (
        DataFrame(listed_paths.toDF(), spark)
        .selectExpr(normalize_path_expr("value"))
        .subtract(scanned_paths)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, so readers never see a partial write."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    with _PUBLISH_LOCK:
        if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
            return
    fs.delete(temp_path, False)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"Cannot publish {path}: another run has written it.")
    raise OSError(f"Cannot publish {path}: the file system refuses to rename it.")


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder created by this run."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


def create_export_writer(rows: DataFrame, folder: str, suffix: str) -> DataFrameWriter:
    """Return a writer that overwrites a same-format export; raise if other content exists."""
    for name in children(rows.sparkSession, folder):
        is_export = name.startswith("part-") and name.endswith(suffix)
        if not is_export and name not in ("_SUCCESS", "_temporary"):
            raise FileExistsError(
                f"{folder} holds {name}, which no earlier export wrote."
            )
    return rows.write.mode("overwrite")


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    folder = f"{get_checkpoint_dir(spark)}/hangarworks-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

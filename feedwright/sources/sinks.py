"""Writing Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a file or folder exists on the URI's Hadoop file system."""
    fs, path = _fs_path(spark, uri)
    return bool(fs.exists(path))


def folders_like(spark: SparkSession, pattern: str) -> list[str]:
    """Folders whose URI matches a pattern with ``*``, in order."""
    fs, path = _fs_path(spark, pattern)
    return sorted(found.getPath().toString() for found in fs.globStatus(path) or [] if found.isDirectory())


def write_parquet_new(df: DataFrame, uri: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` to a folder that must not exist yet.

    Uses Spark's ``errorifexists`` mode, so an existing target fails the job
    before anything is written and is left unchanged; nothing is appended or
    overwritten.  The commit protocol publishes the files only when every
    task has succeeded, so a lost executor causes a retry, not a partial folder.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)

"""Session settings and shared working folders.

Jobs that persist intermediate state (keyed-table versions, commit logs,
stream checkpoints, staged tables) put it under the folder the cluster names
in ``spark.checkpoint.dir``.  That folder must be shared storage (HDFS, an
object store, or a network file system) on a real cluster; a folder local to
one machine would be lost with that machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Spark broadcasts a side of a join only
# below the session's threshold for stored tables, or when adaptive execution
# has measured it; everything larger stays a shuffle join.  Skew-join splitting
# spreads the rows of a hot key over several tasks, also where that costs a
# later step another shuffle.  Tasks stay small however large the tables are:
# stored tables are read in small pieces, shuffles start with many partitions,
# which adaptive execution joins up to the advisory size, and hot keys are split
# from that size on.  A few MB of packed rows can take a hundred times as much
# memory once they are joined and sorted.  Stored tables are packed with Zstandard,
# which takes a third less disk for rows with long text keys than Snappy.
RECOMMENDED_CONF = {
    "spark.sql.files.maxPartitionBytes": "16MB",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session (SQL settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def limit_batches(spark: SparkSession, size: int | None) -> None:
    """Let Spark pack at most about ``size`` bytes of rows into a batch for Python; None: its default."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if size is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, str(size))


def build_session(master: str = "local[*]", app: str = "feedwright",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``spark.checkpoint.dir`` is left alone when the deployment sets it.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application.

    Raises when the session names none: jobs must not fall back to a folder
    that only one machine can see.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/feedwright/{name}/{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Cuts the lineage like a reliable checkpoint, but computes the input only
    once (``DataFrame.checkpoint`` recomputes it unless it is also cached),
    and the written table survives lost executors.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Session settings the jobs rely on, and reliable materialization.

``configure`` turns on adaptive execution with skew-join splitting and runtime broadcast
conversion, pins the session time zone, and keeps ANSI arithmetic (overflow is an error).
``materialize_table`` cuts lineage with a table in the folder the cluster names in
``spark.checkpoint.dir``; it never uses executor-local storage, so a lost executor does not
lose the materialized data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects. Broadcast thresholds stay small on purpose: a side is
# broadcast only when its measured size (planner statistics or the adaptive runtime's
# shuffle statistics) is under them; beyond them the join shuffles and adaptive skew
# handling splits hot partitions.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Partition sizing: scans split files into ~256 MB tasks; shuffles start from
    # spark.sql.shuffle.partitions (set it high on a cluster, e.g. data size / 128 MB) and
    # adaptive execution coalesces them toward 256 MB, splitting skewed ones.
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * 1024 * 1024),
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies the runtime settings the jobs rely on (session-scoped, safe to repeat)."""
    for k, v in RECOMMENDED.items():
        spark.conf.set(k, v)
    return spark


def default_warehouse_dir(spark: SparkSession) -> str:
    """Where Spark keeps its warehouse if ``spark.sql.warehouse.dir`` is not set."""
    return "file:" + os.path.join(spark.sparkContext._jvm.java.lang.System.getProperty("user.dir"), "spark-warehouse")


def warehouse_dir(spark: SparkSession) -> str:
    """The folder of ``spark.sql.warehouse.dir``, which must be shared storage on a cluster.

    Left at its default it is a folder of the machine that started Spark, which executors
    elsewhere cannot write to. Tables are then kept beside the checkpoints, in ``warehouse``
    under ``spark.checkpoint.dir``, which all executors share.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if named != default_warehouse_dir(spark) or sc.master == "local" or sc.master.startswith("local["):
        return named
    shared = named_checkpoint_dir(spark) or sc.getCheckpointDir()
    if shared:
        return shared.rstrip("/") + "/warehouse"
    if sc.master.startswith("local"):
        return named
    raise ValueError("set spark.sql.warehouse.dir or spark.checkpoint.dir to storage that all executors share")


def named_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses the folder already set on the context or named by ``spark.checkpoint.dir``; only
    when neither is set does it choose a folder under the session's warehouse directory,
    which on a cluster is shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(named_checkpoint_dir(spark) or warehouse_dir(spark) + "/_checkpoints")
    return sc.getCheckpointDir()


def materialize_table(df: DataFrame) -> DataFrame:
    """Writes ``df`` as a Parquet table in the checkpoint folder and reads it back.

    Unlike an RDD checkpoint, the result is a file scan: the planner sees its real size (so
    a small result can be broadcast by the planner's own threshold) and later filters and
    column pruning reach the files.
    """
    import uuid

    path = checkpoint_dir(df.sparkSession).rstrip("/") + "/tables/" + uuid.uuid4().hex
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def local_session(cores: int = 8, shuffle_partitions: int = 8, scratch: str | None = None) -> SparkSession:
    """A local session for development and tests, with the recommended settings.

    ``scratch`` names a folder for the checkpoint and warehouse directories when the
    environment does not already name them.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("strata")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("STRATA_DRIVER_MEMORY", "8g"))
    )
    if scratch:
        builder = builder.config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    for k, v in RECOMMENDED.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if scratch and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    spark.sparkContext.setLogLevel("ERROR")
    return spark

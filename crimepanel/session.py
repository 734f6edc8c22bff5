"""Spark session and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def get_spark(master: str | None = None, app_name: str = "crimepanel") -> SparkSession:
    """Return the active session, or build one tuned for this workload.

    Adaptive execution stays on so that shuffle partitions coalesce and skewed
    join partitions split at run time; the UI is off.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names; all executors must reach it."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(configured)
    return context.getCheckpointDir()


def scratch_table_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for a written table."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/crimepanel/{name}-{uuid.uuid4().hex[:12]}"


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    It is worked out once, survives lost executors, and has a known size, by which
    Spark plans the joins with it.
    """
    path = scratch_table_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lasting_dir(spark: SparkSession, name: str) -> str:
    """A folder that all sessions with the same shared folder know by this name."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/crimepanel/{name}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder, wherever the shared folder lies.  Only for folders made by the caller itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

"""Gap-free global ranking without funnelling a table through one task.

``row_number()`` over a window with no partition moves every row into one
task.  :func:`global_rank` instead range-partitions the table on the order
keys, numbers rows inside each range partition, and adds the row count of all
earlier partitions (a table with one row per partition, broadcast).  The
range-partitioned table is checkpointed first so that partition membership is
fixed between the two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1..n in the given order, ties broken by the order as given.

    The order should be total (end with a unique column) for a deterministic result.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("__pid", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    out = local.join(F.broadcast(offsets), "__pid")
    return out.withColumn(rank_col, (F.coalesce("__offset", F.lit(0)) + F.col("__local")).cast("int")).drop(
        "__pid", "__local", "__offset"
    )

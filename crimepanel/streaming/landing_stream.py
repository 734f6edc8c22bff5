"""Validate landed files continuously, keeping one verdict per path.

Arriving listing rows are judged with the batch rules.  Each micro-batch reads the
population responses anew, so that one which lands while the stream runs is judged
by its body too.  A micro-batch's verdicts are written to a
partition named after its batch id, which a replayed batch overwrites.  The
current verdict of a path is its latest by modification time, so a file landed
again replaces its earlier verdict.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crimepanel.sources.landing import landed_file_verdicts

BATCH_COL = "batch_id"


def start_landing_validation_stream(
    landed: DataFrame,
    read_responses: Callable[[SparkSession], DataFrame],
    store_dir: str,
    checkpoint_location: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start judging streamed landing-zone rows into ``<store_dir>/verdicts``.

    ``read_responses`` returns the population responses (``path`` and ``body``) that
    have landed by the time it is called.  A response must land before its listing row.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            landed_file_verdicts(batch, read_responses(batch.sparkSession)).withColumn(BATCH_COL, F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL)
            .parquet(f"{store_dir}/verdicts")
        )

    writer = landed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_landing_verdicts(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(path, ok, reason, modified_at)``: the latest verdict of every path seen so far."""
    seen = spark.read.parquet(f"{store_dir}/verdicts")
    latest = seen.groupBy("path").agg(
        F.max_by(F.struct("ok", "reason", "modified_at"), F.struct("modified_at", BATCH_COL)).alias("v")
    )
    return latest.select("path", "v.ok", "v.reason", "v.modified_at")

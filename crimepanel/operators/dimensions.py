"""Broadcasting of lookup tables whose size the plan already knows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimepanel.session import stored_table

#: Largest lookup, by Spark's own estimate, that is sent to every executor.
MAX_BYTES = 64 * 1024 * 1024


def broadcast_small(df: DataFrame) -> DataFrame:
    """``broadcast(df)`` where the plan's statistics put it at 64 MiB or less, else ``df``.

    Reading the estimate runs no job.  A larger table, or one of unknown size, is
    left to adaptive execution, which picks a join from the sizes it measures.
    """
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(df) if estimate <= MAX_BYTES else df


def small_lookup(df: DataFrame, name: str) -> DataFrame:
    """A lookup that joins or sums made: written first, as Spark's estimate for such a plan is far too high."""
    return broadcast_small(stored_table(df, name))

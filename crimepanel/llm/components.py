"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Each step keeps
    at most one row per link, so a hub never multiplies its links.  The links are
    checkpointed after each round, which keeps plans short and survives lost
    executors.

    Returns ``node`` and ``component``.  Nodes without a link to another node do
    not appear; null ends are ignored.
    """
    pairs = (
        links.select(F.least(left, right).alias("low"), F.greatest(left, right).alias("high"))
        .where("low < high")
        .distinct()
        .checkpoint()
    )
    state = _state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("high").alias("low"), F.col("low").alias("high")))
        smallest = both.groupBy("low").agg(F.least("low", F.min("high")).alias("root"))
        pairs = (
            both.where("low < high")
            .join(smallest, "low")
            .select(F.col("root").alias("low"), "high")
            .distinct()
        )
        roots = pairs.groupBy("high").agg(F.min("low").alias("root"))
        pairs = (
            pairs.join(roots, "high")
            .select(F.explode(F.array(
                F.struct(F.col("root").alias("low"), "high"),
                F.struct(F.col("root").alias("low"), F.col("low").alias("high")),
            )).alias("pair"))
            .select("pair.*")
            .where("low < high")
            .distinct()
            .checkpoint()
        )
        before, state = state, _state(pairs)
        if state == before:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )


def _state(pairs: DataFrame) -> tuple:
    """Count and an order-free digest of the links, to see whether a round changed them."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high")), F.bit_xor(F.xxhash64("high", "low"))).first())

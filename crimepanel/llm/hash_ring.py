"""Sharding on a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells of the ring, or four for each virtual node if these are more.  Rows are counted
#: per cell, so what the driver plans with depends on the shards, not on the table's size.
CELLS = 1 << 14


def assign_shards(docs: DataFrame, shards: int, nodes: int = 100, id: str = "doc_id") -> DataFrame:
    """Put every row into one of ``shards`` shards whose row counts differ by at most one.

    Each shard owns ``nodes`` random cells of a ring.  A row starts at the cell its
    id hashes to and belongs to the next virtual node clockwise; where that shard
    is full, it goes on to the next node's shard.  Rows of one cell share their
    way, so the overflow is settled on row counts per cell, in order of distance.
    Each shard holds its share of the rows exactly: the first shards take one
    more where the rows don't divide evenly.

    Adds ``shard`` and ``slot`` (from 0 without gaps within a shard) to ``docs``,
    replacing columns of those names.  Rows with equal or null ids are kept, each
    with a slot of its own; an empty table gives an empty result.
    """
    cells = max(CELLS, 4 * shards * nodes)
    hashed = F.xxhash64(id)
    placed = docs.withColumns({"__cell": F.pmod(hashed, F.lit(cells)).cast("int"), "__order": hashed})
    counts = {r["__cell"]: r["count"] for r in placed.groupBy("__cell").count().collect()}
    stretches = docs.sparkSession.createDataFrame(
        _settle(counts, shards, nodes, cells), "__cell int, __first long, __last long, shard int, __offset long"
    )
    ranks = placed.selectExpr(
        "*", f"row_number() over (partition by __cell order by __order, `{id}`) - 1 as __rank"
    ).drop("shard", "slot")
    # At most one stretch per cell and shard that splits it: a table of bounded size.
    return (
        ranks.join(F.broadcast(stretches), "__cell")
        .where("__rank between __first and __last")
        .withColumn("slot", F.col("__rank") - F.col("__first") + F.col("__offset"))
        .drop("__cell", "__order", "__rank", "__first", "__last", "__offset")
    )


def _settle(counts: dict[int, int], shards: int, nodes: int, cells: int) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each cell go to which shard, and from which slot on."""
    owners: dict[int, int] = {}
    for shard in range(shards):
        for node in range(nodes):
            cell = int.from_bytes(hashlib.sha256(f"{shard}:{node}".encode()).digest()[:8]) % cells
            while cell in owners:
                cell = (cell + 1) % cells
            owners[cell] = shard
    ring = sorted(owners)
    way = [owners[cell] for cell in ring]
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    capacity = list(room)
    waiting, node = [], 0
    for cell in sorted(counts):
        while node < len(ring) and ring[node] < cell:
            node += 1
        waiting.append((cell, 0, node))
    found, distance = [], 0
    while waiting:
        rest = []
        for cell, first, node in waiting:
            shard = way[(node + distance) % len(way)]
            taken = min(room[shard], counts[cell] - first)
            if taken:
                found.append((cell, first, first + taken - 1, shard, capacity[shard] - room[shard]))
                room[shard] -= taken
            if first + taken < counts[cell]:
                rest.append((cell, first + taken, node))
        waiting, distance = rest, distance + 1
    return found

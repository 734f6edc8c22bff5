"""Nearest neighbours by a permutation index: pivots, inverted files, footrule distance, rerank."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score double"


def usual_length(table: DataFrame, vector: str) -> int:
    """The most frequent length of a vector, -1 without any."""
    sizes = table.where(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sizes["n"] if sizes else -1


def usable_vectors(table: DataFrame, length: int, id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` of rows that have a direction and a given length.

    Left out: null and zero vectors, those with a null or non-finite component,
    and those of another length.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.where((F.size(vector) == length) & ~bad).where(
        F.exists(vector, lambda x: x != 0)
    ).select(F.col(id).alias("vec_id"), F.col(vector).alias("vector"))


def nearest(
    table: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 512, posted: int = 64, reranked: float = 0.06,
    block: int = 16384, query_block: int = 16384, id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest cosine to each row of ``queries``, itself excepted.

    ``pivots`` vectors, those with the smallest hashes, stand for places.  A vector is
    represented by the ``posted`` pivots nearest to it, in order.  The table is indexed
    in blocks of about ``block`` distinct vectors; a block has an inverted file per pivot
    and posts a vector, with the pivot's position, only in those of its own pivots.  A
    query reads only the files of its own pivots, which hold the share
    ``(posted / pivots) ** 2`` of all positions.  They give the footrule distance of both
    lists, and the ``reranked`` share of each block that comes closest is compared exactly.

    Equal vectors are indexed once, with their ``k + 1`` smallest ids: more can't be
    among the nearest.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the cosine in double precision; ties go to the smaller id.  Queries
    and rows without a usable vector take no part, an empty table gives no rows,
    and a table of fewer than ``k`` others gives all of them.
    """
    length = usual_length(table, vector)
    rows = usable_vectors(table, length, id, vector).checkpoint()
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (
        rows.withColumn("nr", F.row_number().over(same)).where(F.col("nr") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .checkpoint()
    )
    chosen = distinct.orderBy(F.xxhash64("vector"), F.get("ids", F.lit(0))).limit(pivots).select("vector").collect()
    asked = usable_vectors(queries, length, id, vector)
    if not chosen:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    base = _unit(np.array([r["vector"] for r in chosen], dtype=float))

    blocks = max(1, -(-distinct.count() // block))
    query_blocks = max(1, -(-asked.count() // query_block))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = distinct.withColumn("b", F.pmod(F.xxhash64("vector"), F.lit(blocks)).cast("int")).withColumn("q", every(query_blocks))
    right = asked.withColumn("q", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")).withColumn("b", every(blocks))

    def search(indexed: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        return _search(indexed, asking, base, posted, k, reranked)

    found = left.groupBy("b", "q").cogroup(right.groupBy("b", "q")).applyInPandas(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that very large or small components stay finite."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _nearest_pivots(vectors: np.ndarray, base: np.ndarray, posted: int) -> np.ndarray:
    """For each vector, the numbers of its nearest pivots, nearest first."""
    return np.argsort(-(vectors @ base.T), axis=1, kind="stable")[:, :posted].astype(np.int32)


def _inverted_files(pivots: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pivot, the rows that have it among their nearest and its position there."""
    rows, positions = np.indices(pivots.shape, dtype=np.int32).reshape(2, -1)
    order = np.argsort(pivots.ravel(), kind="stable")
    ends = np.bincount(pivots.ravel(), minlength=count).cumsum()[:-1]
    return list(zip(np.split(rows[order], ends), np.split(positions[order], ends)))


def _search(
    indexed: pd.DataFrame, asking: pd.DataFrame, base: np.ndarray, posted: int, k: int, reranked: float
) -> pd.DataFrame:
    if indexed.empty or asking.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    posted = min(posted, len(base))
    vectors = _unit(np.stack(indexed["vector"].to_numpy()).astype(float))
    files = _inverted_files(_nearest_pivots(vectors, base, posted), len(base))
    ids = indexed["ids"].to_numpy()
    wanted = _unit(np.stack(asking["vector"].to_numpy()).astype(float))
    kept = min(len(vectors), max(20 * k, int(reranked * len(vectors))))
    found = []
    for query, own, pivots in zip(asking["vec_id"], wanted, _nearest_pivots(wanted, base, posted)):
        # A pivot that a list lacks counts as its next position. The footrule distance is then
        # posted * (posted + 1) less twice this sum over the pivots that both lists have.
        common = np.zeros(len(vectors), dtype=np.int32)
        for position, pivot in enumerate(pivots):
            rows, positions = files[pivot]
            common[rows] += posted - np.maximum(positions, position)
        near = np.argpartition(-common, kept - 1)[:kept]
        scores = (vectors[near] * own).sum(axis=1)
        # Any vector as good as the k-th best other one may hold one of the k smallest ids.
        limit = np.sort(scores)[-min(kept, k + 1)]
        options = [(-s, i) for s, r in zip(scores, near) if s >= limit for i in ids[r] if i != query]
        found += [(query, i, -s) for s, i in sorted(options)[:k]]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

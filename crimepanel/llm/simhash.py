"""Near duplicates by SimHash: fingerprints, a grid over their bit counts, and exact verification.

Cutting a 64-bit fingerprint into 32 segments of two bits and counting the ones
in each gives a point in a 32-dimensional grid.  Two fingerprints that differ in
``d`` bits are at most ``d`` apart there in Manhattan distance, so points farther
apart need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimepanel.llm.components import connected_components

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
EVEN_BITS = 0x5555555555555555
SEGMENTS = 32
#: Shingles hashed at a time, which bounds the memory a very long text takes.
BLOCK = 1 << 16


def simhash(text: str | None, words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included; 0 for no words."""
    tokens = (text or "").encode().translate(LOWER).split()
    if not tokens:
        return 0
    shingles = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, shingles, BLOCK):
        stop = min(shingles, start + BLOCK)
        runs = zip(*(tokens[start + i : stop + i] for i in range(words))) if len(tokens) >= words else [tokens]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, text: str = "text") -> Column:
    """Column with the SimHash of ``text``; null and empty texts give 0."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, words) for t in batch], dtype="int64")

    return of(docs[text])


def near_duplicates(
    docs: DataFrame, words: int = 3, distance: int = 3, id: str = "doc_id", text: str = "text", cell_rows: int = 2000
) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` differing bits.

    Returns one row per document: ``id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links, its own included.
    Texts without words share fingerprint 0 and are linked like any others; a
    repeated id counts once per row; an empty table gives an empty result.
    Columns other than ``id`` and ``text`` are not read.
    """
    marked = docs.select(F.col(id).alias("doc"), fingerprints(docs, words, text).alias("bits")).checkpoint()
    nodes = marked.groupBy("bits").agg(F.min("doc").alias("node"))
    found = connected_components(links(nodes, distance, cell_rows), "a", "b")
    classes = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(classes, "bits").select(
        F.col("doc").alias(id), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def links(nodes: DataFrame, distance: int, cell_rows: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``distance`` bits apart.

    The segments fall into ``distance + 3`` parts.  A pair within the distance has
    equal counts in at least three of them, so every choice of three parts is one
    grid cell to meet in.  Cells above ``cell_rows`` are dealt out as pairs of
    blocks, so no task holds more than two blocks; each task returns a spanning
    forest of its links rather than all pairs.
    """
    parts = distance + 3
    two, one = F.col("bits").bitwiseAND(F.shiftrightunsigned("bits", 1)), F.col("bits").bitwiseXOR(
        F.shiftrightunsigned("bits", 1)
    )
    counts = F.shiftleft(two.bitwiseAND(F.lit(EVEN_BITS)), 1).bitwiseOR(one.bitwiseAND(F.lit(EVEN_BITS)))
    cells = nodes.withColumn("counts", counts).select(
        "node", "bits",
        F.explode(F.array(*(
            F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(_mask(chosen, parts))))
            for i, chosen in enumerate(combinations(range(parts), 3))
        ))).alias("cell"),
    )
    shared = cells.groupBy("cell").count().where("count > 1")
    blocks = F.ceil(F.col("count") / cell_rows).cast("int")
    own = F.pmod(F.xxhash64("bits"), blocks).cast("int")
    dealt = (
        cells.join(shared, "cell")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "bits", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
        .withColumn("ones", F.bit_count("bits"))
    )
    return (
        dealt.repartition("cell")
        .sortWithinPartitions("cell", "ones")
        .mapInPandas(lambda batches: _forests(batches, distance), "a long, b long")
        .distinct()
    )


def _mask(chosen: tuple[int, ...], parts: int) -> int:
    """Signed mask of the two-bit segments that belong to the chosen parts."""
    mask = sum(3 << 2 * s for s in range(SEGMENTS) if s % parts in chosen)
    return mask - (1 << 64) if mask >> 63 else mask


def _forests(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Compare within cells; a cell that continues in the next batch is carried over whole."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        cell = rows["cell"].to_numpy()
        cut = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
        rest = rows.iloc[cut:]
        yield _forest(rows.iloc[:cut], distance)
    if rest is not None:
        yield _forest(rest, distance)


def _forest(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Compare each row with the next, the one after, and so on while cell and bit count allow."""
    cell, ones, node = (rows[c].to_numpy() for c in ("cell", "ones", "node"))
    bits = rows["bits"].to_numpy().view(np.uint64)
    counts = _segment_counts(bits)
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = x = root.get(up, up)
        return x

    kept, at, step = [], np.arange(len(cell)), 1
    while len(at := at[at + step < len(cell)]):
        to = at + step
        at = at[(cell[at] == cell[to]) & (ones[to] - ones[at] <= distance)]
        to = at + step
        near = np.abs(counts[at] - counts[to]).sum(axis=1) <= distance
        one, two = at[near], to[near]
        exact = np.bitwise_count(bits[one] ^ bits[two]) <= distance
        for a, b in zip(node[one[exact]].tolist(), node[two[exact]].tolist()):
            if (x := top(a)) != (y := top(b)):
                root[max(x, y)] = min(x, y)
                kept.append((a, b))
        step += 1
    return pd.DataFrame(kept, columns=["a", "b"], dtype="int64")


def _segment_counts(bits: np.ndarray) -> np.ndarray:
    """Ones in each two-bit segment, a row of 32 small numbers per fingerprint."""
    flat = np.unpackbits(bits.astype(">u8").view(np.uint8)).reshape(-1, SEGMENTS, 2)
    return flat.sum(axis=2, dtype=np.int8)

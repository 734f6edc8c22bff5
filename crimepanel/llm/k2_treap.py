"""Ranked lexical search with a K2-treap: a quadtree over terms and documents that knows its best cells.

Documents are indexed in blocks.  A block is a grid with a row for each term and a
column for each document; a cell holds the term's impact on the document's score.
Squares of cells are merged four by four up to the whole grid, each with the
largest impact within it.  A search goes down from the top along the rows of all
its terms at once, taking the document ranges that could score highest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimepanel.session import scratch_table_dir

#: Terms are runs of letters and digits; everything beyond ASCII counts as a letter.
TERM = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The same for texts as bytes: capitals become small, all that separates terms a space.
AS_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: A block ends with the document that reaches one of these.
BLOCK_DOCS, BLOCK_BYTES = 1 << 14, 1 << 22
#: Queries that go to a block in one row, and those of them that are searched together.
PACK, TOGETHER = 1024, 64
#: Document ranges of each query that are opened at once.
WAVE = 128
INDEX = "ids binary, terms array<string>, found array<int>, masks binary, maxima binary"
QUADRANTS = np.array([[bin(mask & ((1 << q) - 1)).count("1") for q in range(4)] for mask in range(16)], dtype=np.int64)


def build_index(docs: DataFrame, id: str = "doc_id", text: str = "text") -> tuple[DataFrame, int]:
    """The index of ``docs`` as a stored table with a row for each block, and how many documents have terms.

    Documents with a null id, a null text or no term take no part.  A text of any
    length is indexed whole.
    """
    known = docs.where(F.col(id).isNotNull() & F.col(text).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    total = known.select("text").mapInArrow(_sizes, "docs long, terms long").agg(
        F.sum("docs").alias("docs"), F.sum("terms").alias("terms")
    ).first()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for own, body in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                words = body.translate(AS_TERMS).split()
                if words:
                    ids.append(own)
                    texts.append(words)
                    size += len(body)
                if len(ids) == BLOCK_DOCS or size >= BLOCK_BYTES:
                    yield _block(ids, texts, total["docs"], total["terms"])
                    ids, texts, size = [], [], 0
        if ids:
            yield _block(ids, texts, total["docs"], total["terms"])

    path = scratch_table_dir(docs.sparkSession, "index")
    known.mapInArrow(blocks, INDEX).write.parquet(path)
    return docs.sparkSession.read.schema(INDEX).parquet(path), total["docs"] or 0


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each batch have terms, and how many terms."""
    for batch in batches:
        sizes = [len(body.translate(AS_TERMS).split()) for body in batch["text"].cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_pydict({"docs": [sum(map(bool, sizes))], "terms": [sum(sizes)]})


def _block(ids: list[int], texts: list[list[bytes]], docs: int, terms: int) -> pa.RecordBatch:
    # Columns in order of length: terms weigh most in short documents, so the best ones are close together.
    lengths = np.array([len(words) for words in texts])
    order = np.argsort(lengths, kind="stable")
    lengths = lengths[order]
    words = pa.array([w for i in order for w in texts[i]], pa.large_binary()).dictionary_encode()
    pairs, times = np.unique(
        words.indices.to_numpy().astype(np.int64) * len(ids) + np.repeat(np.arange(len(ids)), lengths), return_counts=True
    )
    row, column = np.divmod(pairs, len(ids))
    # Rows in order of frequency: rare terms then share large, nearly empty squares.
    found = np.bincount(row)
    by_frequency = np.argsort(-found, kind="stable")
    place = np.empty_like(by_frequency)
    place[by_frequency] = np.arange(len(found))
    norm = np.array([50 + 50 * int(n) * docs // terms for n in lengths], dtype=np.int64)
    impact = 1_000_000_000 * times // (1000 * times + 20 * norm[column])
    masks, maxima = _treap(place[row], column, impact)
    return pa.RecordBatch.from_arrays([
        pa.array([np.array(ids, dtype=np.int64)[order].tobytes()], pa.binary()),
        pa.array([words.dictionary.take(pa.array(by_frequency)).cast(pa.large_string()).to_pylist()], pa.list_(pa.string())),
        pa.array([found[by_frequency].astype(np.int32)], pa.list_(pa.int32())),
        pa.array([_packed(masks)], pa.binary()), pa.array([_packed(maxima)], pa.binary()),
    ], ["ids", "terms", "found", "masks", "maxima"])


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed, after the number of bytes."""
    return len(numbers.tobytes()).to_bytes(8) + pa.compress(numbers.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd"), dtype=kind)


def _spread(numbers: np.ndarray) -> np.ndarray:
    """The bits of each number with a zero before each."""
    n = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        n = (n | (n << np.uint64(shift))) & np.uint64(mask)
    return n


def _treap(row: np.ndarray, column: np.ndarray, impact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The squares from the whole grid down to single cells, those of one size in Z-order.

    ``masks`` tells which quarters of a square hold anything, for all but single
    cells; ``maxima`` how far a square's largest impact stays below that of the square around it.
    """
    levels = max(1, int(max(row.max(), column.max())).bit_length())
    code = (_spread(row) << np.uint64(1)) | _spread(column)
    order = np.argsort(code)
    code, best = code[order], impact[order].astype(np.int32)
    masks, maxima = [], []
    for _ in range(levels):
        around = code >> np.uint64(2)
        starts = np.flatnonzero(np.concatenate([[True], around[1:] != around[:-1]]))
        masks.append(np.bitwise_or.reduceat(np.left_shift(1, (code & np.uint64(3)).astype(np.uint8)).astype(np.uint8), starts))
        most = np.maximum.reduceat(best, starts)
        maxima.append(np.repeat(most, np.diff(np.append(starts, len(code)))) - best)
        code, best = around[starts], most
    return np.concatenate(masks[::-1]), np.concatenate([best, *maxima[::-1]]).astype(np.int32)


class Treap:
    """A block as the search uses it."""

    def __init__(self, ids: bytes, terms: pa.Array, masks: bytes, maxima: bytes):
        self.ids, self.terms = np.frombuffer(ids, dtype=np.int64), terms
        self.masks, self.best = _unpacked(masks, np.uint8), -_unpacked(maxima, np.int32).astype(np.int64)
        quarters = QUADRANTS[self.masks, 3] + (self.masks >> 3)
        #: Where the quarters of each square start; they follow each other in the order of their squares.
        self.first = 1 + np.concatenate([[0], np.cumsum(quarters)[:-1]])
        self.best[0] = -self.best[0]
        self.levels, start, end = 0, 0, 1
        while start < len(self.masks):
            self.best[end : end + quarters[start:end].sum()] += np.repeat(self.best[start:end], quarters[start:end])
            start, end, self.levels = end, end + int(quarters[start:end].sum()), self.levels + 1

    def search(self, items: list[tuple[list[str], list[int]]], k: int, least: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of each item's ``k`` best documents, best first, equal scores by id.

        An item is its terms and their weights.  Documents below ``least``, a score for
        each item, are left out, as are those of score 0.
        """
        of = np.repeat(np.arange(len(items)), [len(terms) for terms, _ in items])
        rows = pc.index_in(pa.array([t for terms, _ in items for t in terms], pa.string()), self.terms)
        held = rows.is_valid().to_numpy(zero_copy_only=False)
        rows, weights = rows.drop_null().to_numpy().astype(np.int64), np.array([w for _, own in items for w in own], dtype=np.int64)[held]
        least = np.maximum(least, 1)
        # Open document ranges: item, level (of 2^level columns), first column and the score none of them exceeds.
        item, level, start = np.arange(len(items)), np.full(len(items), self.levels), np.zeros(len(items), dtype=np.int64)
        bound = np.full(len(items), np.iinfo(np.int64).max)
        # Paths: the square in which a term's row passes a range; ranges that a term isn't in have no path of it.
        within, square = of[held], np.zeros(held.sum(), dtype=np.int64)
        found = [np.array([], dtype=np.int64)] * 3
        while len(item):
            # The best ranges of every item go first, so that the least score that counts rises early.
            order = np.lexsort((-bound, item))
            rank = np.arange(len(item)) - np.searchsorted(item[order], item[order])
            taken = np.zeros(len(item), dtype=bool)
            taken[order[rank < WAVE]] = True
            number, halves = np.cumsum(taken) - 1, 2 * int(taken.sum())
            moving = taken[within]
            row, weight, inside, around = rows[moving], weights[moving], square[moving], number[within[moving]]
            down = np.repeat(level[taken] - 1, 2)
            mask, first, below = self.masks[inside], self.first[inside], (row >> down[2 * around] & 1) * 2
            parts = []
            for side in (0, 1):
                there = (mask >> (below + side) & 1).astype(bool)
                parts.append((2 * around[there] + side, row[there], weight[there], (first + QUADRANTS[mask, below + side])[there]))
            half, row, weight, inside = map(np.concatenate, zip(*parts))
            # Sums of whole numbers below 2^53 are exact in doubles.
            most = np.bincount(half, weight * self.best[inside], halves).astype(np.int64)
            new = np.repeat(item[taken], 2), down, np.repeat(start[taken], 2) + (np.tile([0, 1], halves // 2) << down), most

            single = (new[1] == 0) & (most >= least[new[0]])
            if single.any():
                found = [np.concatenate(p) for p in zip(found, (new[0][single], most[single], self.ids[new[2][single]]))]
                order = np.lexsort((found[2], -found[1], found[0]))
                found = [p[order] for p in found]
                rank = np.arange(len(order)) - np.searchsorted(found[0], found[0])
                last = rank == k - 1
                least[found[0][last]] = np.maximum(least[found[0][last]], found[1][last])
                found = [p[rank < k] for p in found]

            still = np.concatenate([~taken, new[1] > 0])
            item, level, start, bound = (np.concatenate(p) for p in zip((item, level, start, bound), new))
            still &= bound >= least[item]
            place = np.cumsum(still) - 1
            within = np.concatenate([within[~moving], half + len(taken)])
            paths = still[within]
            within = place[within[paths]]
            rows, weights, square = (
                np.concatenate(p)[paths] for p in ((rows[~moving], row), (weights[~moving], weight), (square[~moving], inside))
            )
            item, level, start, bound = item[still], level[still], start[still], bound[still]
        cuts = np.searchsorted(found[0], np.arange(len(items) + 1))
        return [(found[2][a:b], found[1][a:b]) for a, b in zip(cuts, cuts[1:])]


def _packs(items: DataFrame, index: DataFrame, docs: int, id: str, text: str) -> DataFrame:
    """The queries in packs of about ``PACK``: their different terms with the weight of each."""
    spark = items.sparkSession
    asked = items.select(
        F.col(id).cast("long").alias("item"), F.explode(F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(f"({TERM})"))).alias("term")
    ).distinct()
    path = scratch_table_dir(spark, "asked")
    asked.write.parquet(path)
    asked = spark.read.schema(asked.schema).parquet(path)
    known = index.select(F.explode(F.arrays_zip("terms", "found")).alias("of")).select("of.*").join(
        asked.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi"
    )
    weight = F.floor(1000 * F.log((2.0 * docs + 2) / (2 * F.sum("found") + 1))).cast("long")
    weights = known.groupBy(F.col("terms").alias("term")).agg(weight.alias("weight"))
    packs = max(1, -(-asked.select("item").distinct().count() // PACK))
    path = scratch_table_dir(spark, "packs")
    (
        asked.join(weights, "term").groupBy("item").agg(F.collect_list("term").alias("asked"), F.collect_list("weight").alias("weights"))
        .groupBy(F.pmod(F.xxhash64("item"), F.lit(packs)).alias("pack")).agg(F.collect_list(F.struct("item", "asked", "weights")).alias("items"))
        .write.parquet(path)
    )
    return spark.read.parquet(path).select("items")


def search(
    docs: DataFrame, items: DataFrame, k: int = 50, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The ``k`` documents that score highest for each item.

    A document's score is the sum over the item's different terms of the term's
    weight, which falls with the number of documents that hold it, times an impact
    that grows with its occurrences and falls with the document's length.  All of it
    is whole numbers, so results don't depend on how the table is cut.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores rank by
    id, and documents without a term of the item don't appear.  Rows that share an
    item id are one item; a repeated document ranks once for each row.  Items without
    a term that any document holds, and empty tables, give no rows.
    """
    index, total = build_index(docs, id, text)
    packs = _packs(items, index, total, item_id, item_text)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, treap, least = None, None, {}
        for batch in batches:
            for at in range(len(batch)):
                if batch["ids"][at] != held:
                    held = batch["ids"][at]
                    treap = Treap(held.as_py(), batch["terms"][at].values, batch["masks"][at].as_py(), batch["maxima"][at].as_py())
                asked = batch["items"][at].as_py()
                for items in (asked[n : n + TOGETHER] for n in range(0, len(asked), TOGETHER)):
                    known = np.array([least.get(i["item"], 0) for i in items], dtype=np.int64)
                    for item, (docs, scores) in zip(items, treap.search([(i["asked"], i["weights"]) for i in items], k, known)):
                        if len(scores) == k:
                            least[item["item"]] = int(scores[-1])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([item["item"]] * len(scores), pa.int64()), pa.array(docs), pa.array(scores)], ["item", "doc", "score"]
                        )

    # A row for each block and pack: the queries are a stated set, asked of all documents block by block.
    found = index.drop("found").crossJoin(packs).mapInArrow(searched, "item long, doc long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_id), "rank", F.col("doc").alias(id), "score"
    )

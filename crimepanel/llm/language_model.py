"""Text quality from an interpolated modified Kneser-Ney model of trusted text.

The model predicts each character from the three before it.  Its counts stay in
distributed tables that grow with the trusted text.  Documents are scored in
groups: a group asks once for each different run of four characters it holds, the
questions are joined to the counts, and the answers go back to the group's texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimepanel.operators.dimensions import broadcast_small
from crimepanel.session import stored_table

#: Characters in a gram, each in 16 bits of a long, the last one lowest.
ORDER = 4
BITS = 16
#: Trusted characters from which a language has a model of its own; others use that of all trusted text.
OWN_MODEL = 100_000
SHARED = "*"
#: Up to so many models, their discounts (three numbers each) are broadcast.
FEW_MODELS = 100_000
#: Trusted documents held out from which a language has a limit of its own.
OWN_LIMIT = 20
#: Characters counted or scored at once; longer texts are taken in blocks.
BLOCK = 1 << 20
#: Of the trusted documents, one in so many sets the limits instead of being learned.
HELD_OUT = 4


def grams(text: str) -> np.ndarray:
    """Each character with its three predecessors as one number; texts start after three zeros.

    White space and control characters count as spaces.  Characters beyond the
    first 65,536 share the number of one within.
    """
    return np.concatenate([_grams(part) for part in _blocks(text)])


def _blocks(text: str) -> Iterator[np.ndarray]:
    """The characters of a text in blocks, each after the three characters before it."""
    before = np.zeros(ORDER - 1, dtype=np.int64)
    for start in range(0, len(text) or 1, BLOCK):
        codes = np.frombuffer(text[start : start + BLOCK].encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint16)
        line = np.concatenate([before, np.maximum(codes, 32)])
        before = line[len(line) - ORDER + 1 :]
        yield line


def _grams(line: np.ndarray) -> np.ndarray:
    found = line[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        found |= line[ORDER - 1 - back : len(line) - back] << (BITS * back)
    return found


def _grouped(docs: DataFrame, groups: int) -> DataFrame:
    """``docs`` (``id``, ``text``, ``lang``) as compressed packs of rows with their ``group``, which depends on the id alone."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            rows = pa.Table.from_batches([batch]).sort_by("group")
            numbers, starts = np.unique(rows["group"].to_numpy(), return_index=True)
            packs = []
            for start, stop in zip(starts, [*starts[1:], len(rows)]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                    writer.write_table(rows.slice(start, stop - start).combine_chunks())
                packs.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(packs, pa.binary())], ["group", "pack"])

    return docs.withColumn("group", _group("id", groups)).mapInArrow(packed, "group int, pack binary")


def _group(id: str, groups: int) -> Column:
    return F.pmod(F.xxhash64(id), F.lit(groups)).cast("int")


def _unpacked(packs: pd.DataFrame) -> Iterator[tuple]:
    """``id``, ``text`` and ``lang`` of every row."""
    for pack in packs["pack"]:
        rows = pa.ipc.open_stream(pack).read_all()
        yield from zip(*(rows[c].to_pylist() for c in ("id", "text", "lang")))


def _shared(table: DataFrame, *by: str) -> DataFrame:
    """``table`` dealt by some columns, for several uses in one plan that then work it out once.

    Spark shares the dealt rows only among uses that ask for the same columns, which a
    random condition that names all of them, and always holds, sees to.
    """
    return table.repartition(*by).where(F.rand(0) <= F.abs(F.hash(*table.columns).cast("long")) + 1)


def count_grams(packs: DataFrame, learned: DataFrame) -> DataFrame:
    """``group``, ``lang`` and every different ``gram`` of the group's texts, with its number ``n`` in learned ones.

    ``learned`` has the ``id`` and ``group`` of the documents to learn from.
    """

    def counted(packed: pd.DataFrame, chosen: pd.DataFrame) -> pd.DataFrame:
        known, waiting, found = set(chosen["id"]), {}, {}

        def settle(lang: str, learn: bool) -> None:
            gram, n = np.unique(np.concatenate(waiting.pop((lang, learn))), return_counts=True)
            found.setdefault(lang, []).append((gram, n * learn))

        for id, text, lang in _unpacked(packed):
            for line in _blocks(text) if text else ():
                of = lang or SHARED, id in known
                waiting.setdefault(of, []).append(_grams(line))
                if sum(map(len, waiting[of])) >= BLOCK:
                    settle(*of)
        for of in list(waiting):
            settle(*of)
        tables = []
        for lang, parts in found.items():
            gram, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            n = np.bincount(at, np.concatenate([p[1] for p in parts])).astype(np.int64)
            tables.append(pd.DataFrame({"group": packed["group"].iat[0], "lang": lang, "gram": gram, "n": n}))
        return pd.concat(tables) if tables else pd.DataFrame()

    return packs.groupBy("group").cogroup(learned.groupBy("group")).applyInPandas(
        counted, "group int, lang string, gram long, n long"
    )


def probabilities(counts: DataFrame, wanted: DataFrame, models: int | None = None) -> DataFrame:
    """``model``, ``gram`` and ``p``, the probability of each wanted gram's last character after the others.

    ``counts`` has ``model``, ``gram`` and ``n``; ``models`` is the number of models in
    it, if known.  Whole grams use their counts,
    shorter ones the number of different characters seen before them.  Each length
    has its own three discounts, for counts of one, two and more, and hands the
    discounted mass to the length below.
    """
    levels = [_shared(counts, "model", "gram")]
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << BITS * size) - 1)).alias("gram")
        levels.insert(0, _shared(levels[0].groupBy("model", shorter).agg(F.count("*").alias("n")), "model", "gram"))
    scored = wanted.select("model", "gram").withColumn("p", F.lit(2.0**-BITS))
    few = models is not None and models <= FEW_MODELS
    for size, level in enumerate(levels, 1):
        times = [F.count_if(F.least("n", F.lit(3)) == c) for c in (1, 2, 3)]
        seen = level.groupBy("model", F.shiftrightunsigned("gram", BITS).alias("before")).agg(
            F.sum("n").alias("total"), F.array(*times).alias("times")
        )
        discounts = _discounts(level)
        if few:
            discounts = F.broadcast(discounts)
        freed = sum(F.get("times", F.lit(i)) * F.get("discounts", F.lit(i)) for i in range(3))
        before = seen.join(discounts, "model").select("model", "before", "total", "discounts", freed.alias("freed"))
        if few and size == 1:
            # Single characters have one context, the empty one, to which a shuffle would deal all wanted grams.
            before = F.broadcast(before)
        last = F.col("gram") if size == ORDER else F.col("gram").bitwiseAND(F.lit((1 << BITS * size) - 1))
        rest = F.col("n") - F.get("discounts", F.least("n", F.lit(3)).cast("int") - 1)
        scored = (
            scored.withColumns({"own": last, "before": F.shiftrightunsigned(last, BITS)})
            .join(level.select("model", F.col("gram").alias("own"), "n"), ["model", "own"], "left")
            .join(before, ["model", "before"], "left")
            .select("model", "gram", F.coalesce(
                (F.coalesce(rest, F.lit(0.0)) + F.col("freed") * F.col("p")) / F.col("total"), "p"
            ).alias("p"))
        )
    return scored


def _discounts(level: DataFrame) -> DataFrame:
    """Per model, what to take off counts of one, two and more, from how many grams occur one to four times."""
    times = [F.greatest(F.lit(1), F.count_if(F.col("n") == c)) for c in (1, 2, 3, 4)]
    share = times[0] / (times[0] + 2 * times[1])
    off = [F.greatest(F.lit(0.05), F.least(F.lit(c - 0.05), c - (c + 1) * share * times[c] / times[c - 1])) for c in (1, 2, 3)]
    return level.groupBy("model").agg(F.array(*off).alias("discounts"))


def quality(
    docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.995, slack: float = 1.5, group_bytes: int = 1 << 25,
    id: str = "doc_id", text: str = "text", lang: str = "lang",
) -> DataFrame:
    """Score every text by a model of the trusted ones and judge it by its language's limit.

    ``trusted_ids`` lists the ids of trusted documents.  Three quarters of them are
    learned; a language's limit is the perplexity per character that the
    ``quantile`` share of the others stays within, but at least ``slack`` times
    their median, as few documents say little about the extremes.  Languages with
    little trusted text, new and null ones use the model of all trusted text, and one
    with few trusted documents the highest limit.

    Returns ``id``, ``lang``, ``perplexity`` and ``keep`` for every row.  Texts above
    the limit, and null and empty ones, aren't kept; without any trusted text all
    are kept, with a null perplexity.  Other columns of ``docs`` are not read.

    Documents are dealt to groups of about ``group_bytes`` bytes.  Counting and
    scoring stand in one plan, so that the texts are dealt once for both.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    trusted = trusted_ids.select(F.col(id).cast(docs.schema[id].dataType).alias("id")).distinct()
    held_out = F.pmod(F.xxhash64("id", F.lit("limit")), F.lit(HELD_OUT)) == 0
    lengths = rows.where("text != ''").select("id", "lang", F.char_length("text").alias("length"))
    sizes = stored_table(
        lengths.join(trusted.where(~held_out), "id", "left_semi").groupBy("lang").agg(F.sum("length").alias("size")), "sizes"
    )
    if sizes.isEmpty():
        return docs.select(id, lang, F.lit(None).cast("double").alias("perplexity"), F.lit(True).alias("keep"))
    groups = max(1, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes))
    packs = _grouped(rows, groups)

    counts = _shared(count_grams(packs, trusted.where(~held_out).withColumn("group", _group("id", groups))), "lang", "gram")
    large = sizes.where((F.col("size") >= OWN_MODEL) & ~F.col("lang").isin("", SHARED))
    marked = counts.join(broadcast_small(large.select("lang", F.col("lang").alias("own"))), "lang", "left")
    models = F.when(F.col("own").isNull(), F.array(F.lit(SHARED))).otherwise(F.array("own", F.lit(SHARED)))
    learned = marked.where("n > 0").select(F.explode(models).alias("model"), "gram", "n").groupBy("model", "gram").agg(F.sum("n").alias("n"))
    asked = marked.select("group", "lang", F.coalesce("own", F.lit(SHARED)).alias("model"), "gram")
    known = probabilities(learned, asked.select("model", "gram").distinct(), large.count() + 1)
    answers = asked.join(known, ["model", "gram"]).select("group", "lang", "gram", F.log("p").cast("float").alias("log_p"))

    def scored(packed: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        tables = {
            name: (part["gram"].to_numpy(), part["log_p"].to_numpy()) for name, part in answered.sort_values("gram").groupby("lang")
        }
        found = []
        for own, value, name in _unpacked(packed):
            score = None
            if value:
                gram, log_p = tables[name or SHARED]
                total = sum(log_p[np.searchsorted(gram, _grams(line))].sum(dtype=np.float64) for line in _blocks(value))
                score = float(np.exp(-total / len(value)))
            found.append((own, name, score))
        return pd.DataFrame(found, columns=["id", "lang", "perplexity"], dtype=object)

    schema = f"id {docs.schema[id].dataType.simpleString()}, lang string, perplexity double"
    judged = stored_table(packs.groupBy("group").cogroup(answers.groupBy("group")).applyInPandas(scored, schema), "perplexity")
    most = F.greatest(F.percentile_approx("perplexity", quantile, 10_000), slack * F.percentile_approx("perplexity", 0.5, 10_000))
    limits = stored_table(
        judged.where("perplexity is not null").join(trusted.where(held_out), "id", "left_semi").groupBy("lang")
        .agg(most.alias("most"), F.count("*").alias("held_out")), "limits",
    )
    highest = limits.agg(F.max("most")).first()[0]
    own = limits.where(F.col("held_out") >= OWN_LIMIT).select("lang", "most")
    limit = F.coalesce("most", F.lit(float("inf") if highest is None else highest))
    return judged.join(own, "lang", "left").select(
        F.col("id").alias(id), F.col("lang").alias(lang), "perplexity", F.coalesce(F.col("perplexity") <= limit, F.lit(False)).alias("keep")
    )

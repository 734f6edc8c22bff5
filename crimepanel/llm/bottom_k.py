"""Bottom-k sketches of word shingles: mergeable fingerprints that estimate likeness and size.

A sketch is the sorted array of the ``k`` smallest distinct shingle hashes.  All
functions build column expressions, so they run wherever Spark SQL runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_BREAK = "[\\x20\\x09-\\x0D]+"
HASHES = float(1 << 64)


def sketch(text: Column, k: int = 64, words: int = 5) -> Column:
    """The ``k`` smallest distinct hashes of a text's word shingles.

    A text of fewer words is one shingle; a null text or one without words gives
    an empty sketch.
    """
    tokens = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r")), WORD_BREAK)
    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    run = lambda all: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all) - (words - 1), F.lit(1))),
        lambda i: F.xxhash64(*(F.get(all, i + (j - 1)) for j in range(words))),
    )
    # The one-element array names the hashed words, so that they are computed once.
    shingles = F.flatten(F.transform(F.array(hashed), run))
    return F.when(F.get(tokens, F.lit(0)) == "", F.array().cast("array<bigint>")).otherwise(
        F.slice(F.array_sort(F.array_distinct(shingles)), 1, k)
    )


def merged(a: Column, b: Column, k: int = 64) -> Column:
    """The sketch of two parts together, from the sketches of each."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = 64) -> Column:
    """Estimated share of common shingles among all shingles of both; two empty sketches are alike."""
    both = merged(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, k: int = 64) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    share = (F.element_at(a, -1).cast("double") + HASHES / 2) / HASHES
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = 64) -> Column:
    """Estimated share of a's shingles that b has too; an empty text is contained in any."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as text: 16 hex digits per hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next(docs: DataFrame, columns: list[str], id: str = "doc_id", runs: int | None = None) -> DataFrame:
    """Add ``next_<column>``: the values of the row with the next larger id; the last row gets the first's.

    Ids must be unique and not null.  Rows are dealt into runs of neighbouring ids;
    the first row of each run also visits the run before it, so all values move in
    one shuffle and no task sees more than its run.
    """
    spark = docs.sparkSession
    runs = runs or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) * 4)
    shares = [i / runs for i in range(runs)]
    starts = docs.agg(F.min(id), F.percentile_approx(id, shares, 100 * runs)).first()
    starts = sorted({starts[0], *(starts[1] or [])} - {None})
    if not starts:
        return docs.withColumns({f"next_{c}": F.col(c) for c in columns})
    firsts = F.array(*map(F.lit, starts))
    run = F.size(F.filter(firsts, lambda s: s <= F.col(id)))
    visits = F.when(F.array_contains(firsts, F.col(id)), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    order = Window.partitionBy("__run").orderBy("__visits", id)
    return (
        docs.withColumns({"__run": run, "__visits": F.explode(visits)})
        .withColumn("__run", F.pmod(F.col("__run") - F.col("__visits") - 1, F.lit(len(starts))))
        .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
        .where("__visits = 0")
        .drop("__run", "__visits")
    )


def edit_tail(text: Column, following: Column) -> Column:
    """Replace a text's last quarter, in code points, by as many from the start of the following text."""
    length = F.char_length(text)
    quarter = F.floor(length / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), length - quarter), F.substring(following, F.lit(1), quarter))

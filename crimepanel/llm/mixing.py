"""Mixing sources to target weights over fixed-length blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of a source are numbered in so many strands, so that a large source
#: is counted by many tasks.
STRANDS = 512


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``share`` of all words, split by weight, at most ``most`` times its size.

    ``sizes`` has one row per source with ``source`` and ``source_size``.  Sources
    take the weights in turn by name, null last.  What a source can't take is split
    among the others by weight: with sources ordered by how soon they fill up, all
    after the last full one share what is left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fills = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (
        sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
        .withColumn("fills_at", most * F.col("source_size") / F.col("weight"))
        .withColumns({
            "wanted": F.sum("source_size").over(Window.partitionBy()) * share,
            "full": F.coalesce(F.sum("source_size").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "open": F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing)),
        })
        .withColumn("level", (F.col("wanted") - most * F.col("full")) / F.col("open"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(Window.partitionBy()))
        .withColumn("target", F.least(most * F.col("source_size"), F.coalesce("level", "fills_at") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix(
    docs: DataFrame, weights: list[float], share: float = 1.5, most: int = 2, block: int = 64, shards: int = 64,
    id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Draw a mix in which each source has its target share of words.

    The documents of each source, in random order, form one run of words that is
    cut into blocks of ``block`` words.  A source gets as many slots as its target
    has blocks.  Each slot draws its output shard, so the slots a source has in the
    shards are one multinomial draw whose total is exact.  A source's slot numbers
    are mapped to blocks by a pseudorandom permutation of its block numbers, begun
    again once all blocks are used; so uses of its blocks differ by one at most.

    Returns two tables.  The first has a row per document: ``id``, ``source``,
    ``size`` (words), ``source_size``, ``target``, ``taken``, the words taken,
    repeats counted, and ``key``, a hash of id and text.  The second lists the mix, with a row for each part of a
    document in a slot: ``shard``, ``place`` (a random order within the shard),
    ``id``, ``first`` and ``last`` (word positions from 0), ``use`` (0 the first
    time, 1 the second) and ``key``.  The draw depends on ids and texts alone, not on
    how the table is split.

    Texts that are null or without words take no part but keep their row; a null
    source is a source; repeated rows count each.  An empty table gives two empty
    ones.
    """
    chance = lambda *columns: F.xxhash64(F.lit(seed), *columns)
    sized = docs.select(
        F.monotonically_increasing_id().alias("row"), _key(id, text).alias("key"), F.col(id).alias("id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long").alias("size"),
    ).withColumn("strand", F.pmod(chance("key"), F.lit(STRANDS)).cast("int")).checkpoint()

    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    targets = targets.withColumn("blocks", F.ceil(F.col("source_size") / block)).withColumn(
        "slots", F.coalesce(F.round(F.try_divide(F.col("target") * F.col("blocks"), "source_size")), F.lit(0)).cast("long")
    )
    before = Window.partitionBy("source").orderBy("strand").rowsBetween(Window.unboundedPreceding, -1)
    strands = (
        targets.withColumn("strand", F.explode(F.sequence(F.lit(0), F.lit(STRANDS - 1))))
        .join(
            sized.groupBy(F.col("source").alias("of"), F.col("strand").alias("nr")).agg(F.sum("size").alias("words")),
            F.col("source").eqNullSafe(F.col("of")) & (F.col("strand") == F.col("nr")), "left",
        )
        .withColumn("offset", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .select(F.col("source").alias("of"), F.col("strand").alias("nr"), "offset", "source_size", "target", "blocks", "slots")
        .checkpoint()
    )
    within = Window.partitionBy("source", "strand").orderBy(chance("key", F.lit(1)), "key", "row")
    placed = (
        sized.withColumn("own", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(strands, F.col("source").eqNullSafe(F.col("of")) & (F.col("strand") == F.col("nr")))
        .withColumn("start", F.col("own") + F.col("offset"))
    )
    parts = (
        placed.where("size > 0")
        .withColumn("block", F.explode(F.sequence(
            F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)
        )))
        .select(
            "row", "key", "id", "source", "block",
            F.greatest(F.lit(0), F.col("block") * block - F.col("start")).alias("first"),
            (F.least("size", (F.col("block") + 1) * block - F.col("start")) - 1).alias("last"),
        )
    )
    slot = F.col("slot")
    slots = (
        # Few rows become many slots here, so they are dealt out by number, not by size.
        strands.where("nr < slots").repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "nr")
        .withColumn("slot", F.explode(F.sequence(F.col("nr").cast("long"), F.col("slots") - 1, F.lit(STRANDS).cast("long"))))
        .select(
            "of",
            F.pmod(slot % F.col("blocks") * _stride(F.col("blocks")) + F.pmod(chance("of"), F.col("blocks")), F.col("blocks")).alias("index"),
            F.floor(slot / F.col("blocks")).cast("int").alias("use"),
            F.pmod(chance("of", slot), F.lit(shards)).cast("int").alias("shard"),
            chance("of", slot, F.lit(1)).alias("place"),
        )
    )
    # Spark sizes the slots by the few rows they come from, and would send all of them to every task.
    mixed = parts.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("index")))
    taken = mixed.groupBy("row").agg(F.sum(F.col("last") - F.col("first") + 1).alias("taken"))
    report = placed.join(taken, "row", "left").select(
        F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "key",
    )
    return report, mixed.select("shard", "place", F.col("id").alias(id), "first", "last", "use", "key")


def _key(id: str, text: str) -> Column:
    """Tells rows apart by id and text, however the table is split; only repeated rows share it."""
    return F.xxhash64(id, text)


def _stride(blocks: Column) -> Column:
    """A stride that shares no factor with ``blocks``, so that its multiples reach every block once."""
    primes = F.array(*(F.lit(p).cast("long") for p in (1_000_003, 1_299_709, 7_368_787)))
    return F.get(F.filter(primes, lambda p: blocks % p != 0), F.lit(0)) % blocks


def mixed_texts(docs: DataFrame, weights: list[float], id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The texts of a mix: each document once for each time it is used, with the words taken then.

    A document whose words are all taken keeps its text unchanged; else the parts
    taken are joined in order, their words separated by single spaces.  Documents
    that the mix leaves out don't appear.  Rows that share id and text also share
    their parts.  ``shard`` and ``place`` are added: where the mix puts the first part.
    """
    report, parts = mix(docs, weights, id=id, text=text, **options)
    sizes = report.groupBy(F.col("key").alias("__key")).agg(F.max("size").alias("__size"))
    part = F.struct("first", "last", "at")
    uses = (
        parts.groupBy(F.col("key").alias("__key"), "use", "first", "last").agg(F.min(F.struct("shard", "place")).alias("at"))
        .groupBy("__key", "use").agg(F.sort_array(F.collect_list(part)).alias("__parts"))
        .groupBy("__key").agg(F.collect_list("__parts").alias("__uses"))
        .join(sizes, "__key")
    )
    words = F.split(F.btrim(F.col(text), F.lit(" \t\n\v\f\r")), "[\\x20\\x09-\\x0D]+")
    taken = F.aggregate("__parts", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"] + 1)
    cut = F.array_join(F.flatten(F.transform("__parts", lambda p: F.slice(words, p["first"] + 1, p["last"] - p["first"] + 1))), " ")
    return (
        docs.join(uses, _key(id, text) == F.col("__key"))
        .withColumn("__parts", F.explode("__uses"))
        .withColumn(text, F.when(taken == F.col("__size"), F.col(text)).otherwise(cut))
        .withColumns({c: F.get("__parts", F.lit(0))["at"][c] for c in ("shard", "place")})
        .drop("__key", "__uses", "__parts", "__size")
    )

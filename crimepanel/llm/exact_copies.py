"""Exact duplicates: texts grouped by a 128-bit hash, their bytes compared within each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimepanel.session import stored_table


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def normalised(text: str) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def exact_copies(
    docs: DataFrame, id: str = "doc_id", text: str = "text", content_hash: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Tell for every row which row of equal text stays: the one with the smallest id.

    Rows are counted by the hash of their text, which moves no text.  Texts whose
    hash occurs more than once are then compared in full: each task first merges the
    equal ones it holds, so a text with many copies moves once a task.  Hashes that
    turn out to stand for several texts are taken apart by the texts themselves.

    Returns ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    text with its white space evened out) for every row.  A null id gives way to any
    other; where rows repeat an id with equal text, all of them count as kept, as
    nothing tells them apart.  An empty table gives no rows.
    """
    body = F.col("body")
    rows = docs.select(F.col(id).alias("id"), normalised(text).alias("body")).withColumn("hash", content_hash(body))
    hashed = stored_table(rows.select("id", "hash", F.unhex(F.sha2(body, 256)).alias("sha")), "hashes")
    group = F.min("id").alias("keep_id"), F.count("*").alias("group_size")
    copied = stored_table(hashed.groupBy("hash").agg(*group).where("group_size > 1"), "copies")

    # Grouping by the text alone deals the rows anew, which spreads the copies of one hash.
    texts = rows.join(copied.select("hash"), "hash", "left_semi").groupBy("body").agg(*group)
    shared = stored_table(texts.groupBy(content_hash(body).alias("hash")).count().where("count > 1").select("hash"), "collisions")

    alone = hashed.join(shared, "hash", "left_anti").join(copied, "hash", "left").select(
        "id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), "sha",
    )
    apart = rows.join(shared, "hash", "left_semi")
    apart = apart.join(apart.groupBy("body").agg(*group), "body").select(
        "id", "keep_id", "group_size", F.unhex(F.sha2(body, 256)).alias("sha")
    )
    return alone.unionByName(apart).select(
        F.col("id").alias(id), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )

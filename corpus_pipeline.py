"""Prepares a training corpus: quality filter, near duplicates, personal data, source mix, tokens.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written and
read again as the next stage's ``docs``.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimepanel.llm import bpe, jobs, language_model, mixing, personal_data, simhash
from crimepanel.session import scratch_table_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Words in a block of the mix; most documents fit in one.
BLOCK = 2048


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike the trusted text of their language, and empty ones."""
    judged = language_model.quality(docs, jobs.trusted_documents(spark, folder))
    return without(docs, judged.where(~F.col("keep")))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the dropped ids; these are written first, so that their known size decides the join."""
    path = scratch_table_dir(docs.sparkSession, "dropped")
    dropped.select("doc_id").write.parquet(path)
    return docs.join(docs.sparkSession.read.parquet(path), "doc_id", "left_anti").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once if its row is repeated."""
    groups = simhash.near_duplicates(docs, words=3, distance=3)
    return without_repeats(without(docs, groups.where("doc_id != component_id")), docs)


def without_repeats(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """``kept`` with one row for each id and text; only ids that ``docs`` has more than once are compared."""
    path = scratch_table_dir(docs.sparkSession, "repeated")
    docs.groupBy("doc_id").count().where("count > 1").select("doc_id").write.parquet(path)
    repeated = docs.sparkSession.read.parquet(path)
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.sanitise(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share: documents may come twice, once or in part, in the order of the mix."""
    mixed = mixing.mixed_texts(docs, jobs.SOURCE_WEIGHTS, block=BLOCK).repartition("shard").sortWithinPartitions("shard", "place")
    return mixed.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every text, with a digest of what they decode to."""
    return bpe.encode_documents(docs.select("doc_id", "source", "text"), jobs.tokenizer_file(), keep_ids=True).drop("text")


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_table_dir(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

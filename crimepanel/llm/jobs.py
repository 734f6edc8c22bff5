"""Ready-to-run jobs: each takes ``(spark, folder)`` and works on whole tables of that folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimepanel.llm import bottom_k, bpe, exact_copies, hash_ring, k2_treap, language_model, main_text as pages_text, mixing
from crimepanel.llm import permutation_index, personal_data, prefix_trie, simhash, toxicity as toxic_model

SHARDS = 40
QUERY_EVERY = 50
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, by SimHash of three-word shingles."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), words=3, distance=3)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return permutation_index.nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), k=5)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents evenly over 40 shards for parallel reading."""
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return hash_ring.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without menus, adverts and other frame."""
    pages = _table(spark, folder, "pages")
    return pages.select("page_id", "url", pages_text.extract_main_text(pages).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the documents is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    weights = toxic_model.train(docs, _table(spark, folder, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxic_model.toxicity(docs, weights).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return _table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    return language_model.quality(_table(spark, folder, "documents"), trusted_documents(spark, folder))


def quality_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents of each source and language the quality filter keeps, to see which sources a corpus loses."""
    judged = quality_of_documents(spark, folder).select("doc_id", "keep", "perplexity")
    sources = _table(spark, folder, "documents").select("doc_id", "source", "lang")
    return sources.join(judged, "doc_id").groupBy("source", "lang").agg(
        F.count("*").alias("documents"), F.count_if("keep").alias("kept"), (F.count_if("keep") / F.count("*")).alias("share_kept"),
        F.percentile_approx("perplexity", 0.5).alias("median_perplexity"),
    )


def tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, to compare tokenized copies of a corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_documents(docs, tokenizer_file()).drop("text")


def fingerprints_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mergeable fingerprints of all documents, and how they see an edited text and an unrelated one."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = bottom_k.with_next(docs.withColumn("sketch", bottom_k.sketch(F.col("text"))), ["text", "sketch"])
    edited = paired.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), "sketch", "next_sketch",
        bottom_k.edit_tail(F.col("text"), F.col("next_text")).alias("edited"),
    )
    sketched = edited.withColumn("edited_sketch", bottom_k.sketch(F.col("edited")))
    own, other, following = F.col("sketch"), F.col("edited_sketch"), F.col("next_sketch")
    return sketched.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        bottom_k.as_text(own).alias("fingerprint"), bottom_k.as_text(other).alias("edited_fingerprint"),
        bottom_k.resemblance(own, other).alias("near_edited"), bottom_k.resemblance(own, following).alias("near_next"),
        bottom_k.containment(own, other).alias("contained_in_edited"), bottom_k.distinct_shingles(own).alias("distinct_shingles"),
    )


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data, and terms that reveal it."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("identifiers", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal_data.KINDS),
        F.sha2(personal_data.listed(F.col("identifiers")), 256).alias("base_sha256"),
        personal_data.listed(F.concat("identifiers", "terms")).alias("spans"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with weighted sources takes from each document."""
    return mixing.mix(_table(spark, folder, "documents"), SOURCE_WEIGHTS)[0].select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents closest in words to each benchmark item, to find texts that give its answers away."""
    return k2_treap.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=50)


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat the text of another one, white space aside, and which of them stays."""
    return exact_copies.exact_copies(_table(spark, folder, "documents"))


def shared_conversation_starts(spark: SparkSession, folder: str) -> DataFrame:
    """The turns that conversations share once each took up to five first turns from its hundred's first one.

    It tells how much of the text a model could keep from one conversation to the next.
    """
    conv = F.col("conv")
    return prefix_trie.prefix_trie(
        _table(spark, folder, "conversations"), head=F.crc32(conv.cast("string").cast("binary")) % 6, base=conv - conv % 100
    )

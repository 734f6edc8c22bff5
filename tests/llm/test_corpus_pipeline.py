"""Stages of the corpus pipeline on small tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from crimepanel.llm import jobs, mixing


def test_repeated_rows_stay_once(spark):
    texts = {1: "a river runs past the old stone bridge", 2: "winter letters arrive late on the island", 3: None}
    rows = [(i, t, "en", "s", None) for i, t in texts.items()] * 2 + [(9, texts[1], "en", "s", None), (2, "quite another market text under one id", "en", "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([*texts.items(), rows[-1][:2]], key=str)


def test_mixed_texts_are_in_the_order_of_the_mix(spark, scratch):
    docs = spark.range(400).select(
        F.col("id").alias("doc_id"), F.lit("w " * 1500).alias("text"), F.lit("en").alias("lang"), F.lit("s").alias("source"), F.lit(0).alias("n_chars")
    )
    _, parts = mixing.mix(docs, jobs.SOURCE_WEIGHTS, block=corpus_pipeline.BLOCK)
    first = {}
    for r in parts.orderBy("first").collect():
        first.setdefault((r.doc_id, r.use), (r.shard, r.place))
    places = {}
    for (doc, _), at in first.items():
        places.setdefault(doc, set()).add(at)
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(f"{scratch}/mix")
    files = spark.read.parquet(f"{scratch}/mix").select("doc_id", F.input_file_name().alias("file")).collect()
    shards = {}
    for name in {r.file for r in files}:
        at = (-1, 0)
        for doc in (r.doc_id for r in files if r.file == name):
            at = min(p for p in places[doc] if p >= at)
            assert shards.setdefault(at[0], name) == name

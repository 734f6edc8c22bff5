"""Corpus operators on tables with clashing names, large ids, many shards, repeated ids and other file splits."""

import pytest
from pyspark.sql import functions as F

from crimepanel.llm import jobs, mixing, permutation_index, toxicity
from crimepanel.llm.components import connected_components
from crimepanel.llm.hash_ring import assign_shards
from crimepanel.llm.main_text import main_text


def test_components_of_ids_near_the_largest_long(spark):
    links = spark.range(20).select((F.lit(2**62) + F.col("id")).alias("a"), (F.lit(2**62) + F.col("id") + 1).alias("b"))
    found = connected_components(links, "a", "b").collect()
    assert len(found) == 21 and {r["component"] for r in found} == {2**62}


def test_many_shards_and_columns_named_like_helpers(spark):
    table = spark.range(3000).select(F.col("id").alias("doc_id"), *(F.lit("own").alias(c) for c in ("first", "last", "offset")))
    found = assign_shards(table, 200).groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.min("first").alias("own")).collect()
    assert len(found) == 200 and {(r["n"], r["last"], r["own"]) for r in found} == {(15, 14, "own")}


def test_toxicity_of_documents_with_a_column_of_that_name(spark):
    docs = spark.createDataFrame([(n, "vile words" if n % 2 else "kind words", 7) for n in range(40)] + [(90, None, 7)], "doc_id long, text string, toxic int")
    weights = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    scores = {r["text"]: r["s"] for r in docs.select("text", toxicity.toxicity(docs, weights).alias("s")).collect()}
    assert scores["vile words"] > scores["kind words"] and 0 <= scores[None] <= 1


def test_the_mix_does_not_depend_on_how_the_table_is_split(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    taken = [
        sorted((r["doc_id"], r["taken"]) for r in mixing.mix(table, jobs.SOURCE_WEIGHTS)[0].collect())
        for table in (docs.coalesce(1), docs.repartition(9))
    ]
    assert taken[0] == taken[1]


def test_mixed_texts_of_rows_that_share_an_id(spark):
    texts = " ".join(f"a{n}" for n in range(100)), " ".join(f"b{n}" for n in range(70))
    docs = spark.createDataFrame([(1, t, "s") for t in texts], "doc_id long, text string, source string")
    for r in mixing.mixed_texts(docs, [1.0], share=1.0).collect():
        words = r["text"].split()
        assert len(words) == len(set(words)) and {w[0] for w in words} in ({"a"}, {"b"})


def test_queries_of_another_length_take_no_part(spark):
    table = spark.createDataFrame([(n, [float(n), 1.0]) for n in range(30)], "vec_id long, embedding array<double>")
    queries = spark.createDataFrame([(1, [1.0, 1.0]), (2, [1.0, 1.0, 1.0]), (3, [2.0, 1.0, 1.0])], "vec_id long, embedding array<double>")
    assert {r["query_id"] for r in permutation_index.nearest(table, queries, k=2).collect()} == {1}


#: Made-up page text.
PROSE = "<p>" + "A long enough paragraph, with commas, about rivers and stones. " * 3 + "</p>"


@pytest.mark.parametrize("name", ["post-comments", "comment-content", "article-footer", "content-sidebar", "related-article", "main-menu"])
def test_marks_win_over_words_for_the_text(name):
    box = f"<div class='{name}'>" + "<article class='comment'><p>Noise, and more of it, at some length.</p></article>" * 9 + "</div>"
    text = main_text(f"<body><article><h1>Title</h1>{PROSE}{box}</article>{box}</body>")
    assert text.startswith("Title A long") and "Noise" not in text


def test_the_element_that_holds_the_article_stays():
    assert "rivers" in main_text(f"<body><h1>Site</h1><div class='post-content has-sidebar'>{PROSE}</div></body>")
    assert "rivers" in main_text(f"<body><article class='post comments-open'><h2>Title</h2>{PROSE}</article></body>")
    assert main_text("<blockquote>" * 3000 + "deep" + "</blockquote>" * 3000) == "deep"


def test_sources_add_up_to_the_judged_documents(spark, sf001):
    got = jobs.quality_by_source(spark, sf001).collect()
    docs = {(r["source"], r["lang"]): r["count"] for r in spark.read.parquet(f"{sf001}/documents.parquet").groupBy("source", "lang").count().collect()}
    assert {(r["source"], r["lang"]): r["documents"] for r in got} == docs
    assert all(r["share_kept"] == r["kept"] / r["documents"] for r in got) and sum(r["kept"] for r in got) > 0.5 * sum(docs.values())

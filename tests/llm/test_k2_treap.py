"""Ranked search against a plain scan that scores every document for every item."""

import math
import re
from collections import Counter

import pytest

from crimepanel.llm import jobs, k2_treap

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans(k2_treap.CAPITALS, k2_treap.SMALL)


def terms(text):
    return TERM.findall((text or "").translate(SMALL))


def plain_search(docs, items, k):
    counts = [(id, Counter(terms(text))) for id, text in docs if terms(text)]
    total = sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    asked = {}
    for id, text in items:
        asked.setdefault(id, set()).update(terms(text))
    found = []
    for item, wanted in asked.items():
        scores = []
        for id, c in counts:
            norm = 50 + 50 * sum(c.values()) * len(counts) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
                for t in wanted if c[t]
            )
            if score > 0:
                scores.append((-score, id))
        found += [(item, rank, id, -score) for rank, (score, id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def rows(df):
    return sorted(tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect())


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_whole_tables_rank_as_by_a_plain_scan(spark, data_dir, table):
    folder = f"{data_dir}/{table}"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
    found = jobs.search_benchmark_items(spark, folder)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(found) == plain_search(docs, items, 50)


def test_ties_nulls_long_texts_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(k2_treap, "BLOCK_DOCS", 16)
    monkeypatch.setattr(k2_treap, "WAVE", 4)
    texts = ["red fox", "RED fox!", None, "", "...", "Öl öl red", "fox " * 5000, "red\x00fox_1", "blue"]
    docs = [(n, texts[n * n % 9]) for n in range(120)] + [(3, "red fox"), (3, "red fox")]
    items = [(1, "Red, fox"), (2, "öl Öl"), (3, None), (4, "unheard"), (1, "blue"), (None, "1 fox")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("doc_id", "term").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = k2_treap.search(table, asked, k=7, id="term").withColumnRenamed("term", "doc_id")
    got = sorted((tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()), key=lambda r: (r[0] or 0, r[1]))
    want = plain_search(docs, [(i or 0, t) for i, t in items], 7)
    assert [(i or 0, *rest) for i, *rest in got] == want


def test_documents_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red"), (5, "red blue")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red blue")], "item_id long, text string")
    assert [r["doc_id"] for r in k2_treap.search(docs, items).collect()] == [5]
    assert k2_treap.search(docs.limit(0), items).count() == 0
    assert k2_treap.search(docs, items.limit(0)).count() == 0

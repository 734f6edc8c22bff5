"""Sharding, mixing and vector search against their laws and brute force; all rows are made up for the tests."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crimepanel.llm import hash_ring, mixing, permutation_index
from crimepanel.llm.components import connected_components


def test_components_of_a_chain_a_hub_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (7, 6), (500, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_shards_are_even_and_slots_without_gaps(spark):
    rows = spark.range(1003).withColumnRenamed("id", "doc_id").withColumn("slot", F.lit("old"))
    placed = hash_ring.assign_shards(rows, 10).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in placed) == list(range(1003))
    assert {len(s) for s in slots.values()} == {100, 101}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_new_shard_moves_few_rows(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    old, new = ({r.doc_id: r.shard for r in hash_ring.assign_shards(rows, n).collect()} for n in (10, 11))
    assert sum(old[i] != new[i] for i in old) < 0.4 * len(old)


def test_shards_of_odd_rows(spark):
    rows = spark.createDataFrame([(None,), (None,), (5,), (5,), (5,)], "doc_id long")
    assert Counter(r.shard for r in hash_ring.assign_shards(rows, 2).collect()) == {0: 3, 1: 2}
    assert hash_ring.assign_shards(rows.limit(0), 4).count() == 0
    # More shards than rows: each row has one to itself.
    assert len({r.shard for r in hash_ring.assign_shards(rows, 200).collect()}) == 5


@pytest.fixture(scope="module")
def sources(spark):
    rows = [(i, "w " * (i % 90), ["big", "big", "mid", "tiny", None][i % 5] if i % 50 or i % 5 != 3 else "mid") for i in range(600)]
    rows += [(1000, None, "big"), (1001, "", "empty")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mix_meets_its_targets(sources):
    report, parts = mixing.mix(sources, [5.0, 2.0, 1.0], block=16)
    rows = report.collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken <= 2 * r["size"]
    assert len(rows) == sources.count()
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 32 for s in targets)
    assert parts.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] == sum(taken.values())
    assert rows == mixing.mix(sources, [5.0, 2.0, 1.0], block=16)[0].collect() or sorted(rows) == sorted(
        mixing.mix(sources, [5.0, 2.0, 1.0], block=16)[0].collect()
    )


def test_mixed_texts_hold_the_words_taken(sources):
    report, _ = mixing.mix(sources, [5.0, 2.0, 1.0], block=16)
    texts = mixing.mixed_texts(sources, [5.0, 2.0, 1.0], block=16).collect()
    words = Counter()
    for r in texts:
        words[r.doc_id] += len(r.text.split())
    assert {r.doc_id: r.taken for r in report.collect() if r.taken} == dict(words)
    assert mixing.mixed_texts(sources.limit(0), [1.0]).count() == 0


def test_nearest_vectors_recall_and_ties(spark):
    chance = np.random.default_rng(4)
    vectors = chance.normal(size=(3000, 24))
    vectors[100:1100] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [None] * 24), (5200, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in permutation_index.nearest(table, table.where("vec_id % 50 = 0"), block=1000).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, near in found.items():
        score = unit @ unit[query]
        score[query] = -2
        true = sorted(range(3000), key=lambda i: (-round(score[i], 12), i))[:5]
        hits += len(set(true) & {i for i, _ in near})
        assert all(abs(s - score[i]) < 1e-12 for i, s in near)
    assert set(found) == set(range(0, 3000, 50)) and hits >= 0.9 * 5 * len(found)
    assert [i for i, _ in found[0]] == [100, 101, 102, 103, 104] and [i for i, _ in found[100]] == [0, 101, 102, 103, 104]


def test_nearest_vectors_of_small_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in permutation_index.nearest(table, table).orderBy("query_id").collect()] == [(1, 2), (2, 1)]
    assert permutation_index.nearest(table.limit(0), table).count() == 0


def test_many_slots_of_a_mix_are_not_sent_to_every_task(spark):
    docs = spark.range(20).selectExpr("id AS doc_id", "repeat('word ', 100) AS text", "'a' AS source")
    parts = mixing.mix(docs, [1.0])[1]
    parts.collect()
    final = parts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin" in final

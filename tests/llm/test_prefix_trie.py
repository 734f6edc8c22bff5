"""The trie of conversations against one built from written-out turns."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from crimepanel.llm import jobs, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(rows):
    own = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members = {}
    ends = {}
    for c, turns in own.items():
        head = zlib.crc32(str(c).encode()) % 6
        rebuilt = tuple(own.get(c - c % 100, [])[:head] + turns[head:])
        for depth in range(len(rebuilt) + 1):
            members.setdefault(rebuilt[:depth], []).append(c)
        ends.setdefault(rebuilt, []).append(c)
    below = {node: [0, 0, 0] for node in members}
    for node in sorted(members, key=len, reverse=True):
        children, leaves, saved = below[node]
        leaves = leaves or 1
        saved += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = children, leaves, saved
        if node:
            up = below[node[:-1]]
            up[0], up[1], up[2] = up[0] + 1, up[1] + leaves, up[2] + saved
    return sorted((
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), *below[node],
         hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
        for node, convs in members.items()
    ), key=str)


def rows(df):
    return sorted((tuple(r) for r in df.select(*COLUMNS).collect()), key=str)


@pytest.mark.parametrize("table", ["sf0.01", "sf0.1"])
def test_whole_tables_give_the_same_trie(spark, data_dir, table):
    turns = spark.read.parquet(f"{data_dir}/{table}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    assert rows(jobs.shared_conversation_starts(spark, f"{data_dir}/{table}")) == plain_trie(turns)


#: Made-up turns: two long conversations, short and repeated ones, nulls and ties.
TURNS = (
    [(100, n, "user", f"turn {n % 7}") for n in range(40)] + [(101, n, "user", f"turn {n % 7}") for n in range(40)]
    + [(c, n, "user" if n % 2 else "assistant", "same" * n) for c in range(200, 260) for n in range(c % 9)]
    + [(c, 0, "user", "only") for c in range(300, 330)] + [(405, 3, "user", "no base")] * 3
    + [(500, None, "user", "b"), (500, None, None, "a"), (500, 1, "user", None), (None, 1, "user", "lost"), (-7, 1, "user", "below zero")]
)


def trie(table):
    conv = F.col("conv")
    return prefix_trie.prefix_trie(table, F.crc32(conv.cast("string").cast("binary")) % 6, conv - F.pmod(conv, F.lit(100)))


def test_long_short_and_repeated_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "STRETCH", 8)
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumns({"x": F.lit(1), "depth": F.lit(2)})
    assert rows(trie(table)) == plain_trie(TURNS)
    assert trie(table.limit(0)).count() == 0


def test_shared_fingerprints_are_noticed(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PRIMES", (101, 103, 7, 11))
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    assert rows(trie(table)) == plain_trie(TURNS)

"""Toxicity scores from a sparse logistic regression trained by FTRL-proximal."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
#: Hashed features are numbered below this; feature 0 is in every text.
FEATURES = 1 << 22
REMEMBERED = 500_000
_hashes: dict[str, int] = {}


def features(text: str | None) -> np.ndarray:
    """Numbers of the words, word pairs and pairs with one word between, each once; case is ignored."""
    words = WORD.findall((text or "").lower())
    if len(_hashes) > REMEMBERED:
        _hashes.clear()
    for word in set(words).difference(_hashes):
        _hashes[word] = xxhash.xxh64_intdigest(word.encode())
    one = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    pairs = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    skips = one[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + one[2:]
    mixed = np.concatenate([one, pairs, skips])
    return np.unique(np.append((mixed >> np.uint64(20)) % np.uint64(FEATURES - 1) + np.uint64(1), np.uint64(0))).astype(np.int32)


def train_ftrl(
    rows: list[np.ndarray], labels: list[int], passes: int = 2, alpha: float = 1.0, beta: float = 1.0,
    l1: float = 6.0, l2: float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight other than 0, and their weights.

    Each coordinate has a learning rate of its own that falls with its gradients;
    a coordinate whose sum of gradients stays within ``l1`` has weight 0.
    """
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(at: np.ndarray) -> np.ndarray:
        push = z[at]
        return np.where(np.abs(push) <= l1, 0.0, -(push - np.sign(push) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for at, label in zip(rows, labels):
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            rate = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - rate * w
            n[at] += g * g
    used = np.flatnonzero(np.abs(z) > l1)
    return used.astype(np.int32), weights(used)


def train(docs: DataFrame, labels: DataFrame, sample: int = 12_000, id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Weights of all features, learned from ``labels`` (``id`` and ``toxic``).

    Learns from at most ``sample`` labelled documents, those whose ids have the
    smallest hashes; executors turn them into feature numbers and one task learns
    from these, so its work is bounded by the parameter.  Null labels are left out.
    Without a label every text scores 0.
    """
    chosen = (
        labels.where("toxic is not null").select(F.col(id).alias("__id"), F.col("toxic").cast("int").alias("__toxic"))
        .orderBy(F.xxhash64("__id"), "__id").limit(sample)
    )

    @F.pandas_udf("array<int>")
    def numbered(batch: pd.Series) -> pd.Series:
        return batch.map(features)

    # The sample's size is bounded by its parameter.
    rows = docs.join(F.broadcast(chosen), docs[id] == F.col("__id")).select("__id", "__toxic", numbered(docs[text]).alias("at"))

    def fit(sampled: pd.DataFrame) -> pd.DataFrame:
        order = sampled.sort_values("__id").sample(frac=1, random_state=7)
        at, weights = train_ftrl(list(order["at"]), list(order["__toxic"]))
        return pd.DataFrame({"feature": at, "weight": weights})

    learned = rows.groupBy().applyInPandas(fit, "feature int, weight double").toPandas()
    table = np.zeros(FEATURES, dtype=np.float32)
    table[0] = -30
    table[learned["feature"].to_numpy(dtype=np.int64)] = learned["weight"].to_numpy()
    return table


def toxicity(docs: DataFrame, weights: np.ndarray, text: str = "text") -> Column:
    """Column with the probability that a text is toxic; null and empty texts get that of no words."""
    used = np.flatnonzero(weights)
    sparse = docs.sparkSession.sparkContext.broadcast((used, weights[used]))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at, values = sparse.value
        table = np.zeros(FEATURES, dtype=np.float32)
        table[at] = values
        for batch in batches:
            logits = np.array([table[features(t)].sum(dtype=np.float64) for t in batch])
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))), dtype="float64")

    return score(docs[text])

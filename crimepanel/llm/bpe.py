"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton's arcs are tokens and each state is the token just read.  It
starts with one loop per byte; every merge ``a b -> ab`` then adds a gadget: the
state after ``a`` loses its arc ``b``, every state with an arc ``a`` gains an arc
``ab``, and the state after ``ab`` copies the one after ``b``.  What remains
accepts exactly one path for every text: the tokenization that applying the
merges in order would give.  A state's arcs are stored as differences from the
state it copies and looked up in a table that fills as pairs are met.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words whose path is remembered, and arcs in the table, before either starts afresh.
REMEMBERED = 400_000


class Automaton:
    """Compiled merges: ``encode_word`` walks the automaton, ``labels`` gives each token's bytes."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], added: dict[str, int]):
        byte = _bytes_of_symbols()
        spelled = {i: bytes(byte[c] for c in token) for token, i in vocabulary.items()}
        labelled = spelled | {i: token.encode() for token, i in added.items()}
        self.labels = [labelled.get(i, b"") for i in range(max(labelled, default=-1) + 1)]
        self.names = [str(i) for i in range(len(self.labels))]
        self.token = {label: i for i, label in spelled.items()}
        self.longest = max(map(len, self.token), default=1)
        self.added = added
        self.made = dict.fromkeys(spelled, -1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(merges):
            one, two, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.removed[one, two] = rank
            self.made[whole], self.halves[whole] = rank, (one, two)
        self.arcs: dict[tuple[int, int], bool] = {}
        self.paths: dict[str, tuple[int, ...]] = {}

    def has_arc(self, state: int, arc: int, merges: int) -> bool:
        """Whether the state after token ``state`` has the arc once the first ``merges`` gadgets are in."""
        while True:
            if self.removed.get((state, arc), merges) < merges:
                return False
            old, new = self.made[state], self.made[arc]
            if old == new == -1:
                return True
            if state == arc:
                arc, state = self.halves[arc]
                merges = new
            elif new > old:
                arc, merges = self.halves[arc][0], new + 1
            else:
                state, merges = self.halves[state][1], old

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The accepted path, found by taking the longest arc first.

        Only one path leads to each position, so a position that turns out to lead
        nowhere is never entered again and the search stays linear.
        """
        token, arcs, size = self.token, self.arcs, len(word)
        path, starts, dead = [], [0], set()
        at, stop = 0, min(size, self.longest)
        while at < size:
            arc = None
            while stop > at:
                arc = token.get(word[at:stop])
                if arc is not None and stop not in dead:
                    if not path:
                        break
                    pair = (path[-1], arc)
                    known = arcs.get(pair)
                    if known is None:
                        if len(arcs) >= REMEMBERED:
                            arcs.clear()
                        known = arcs[pair] = self.has_arc(*pair, len(self.removed))
                    if known:
                        break
                stop -= 1
            if stop > at:
                path.append(arc)
                starts.append(stop)
                at, stop = stop, min(size, stop + self.longest)
            else:
                dead.add(starts.pop())
                path.pop()
                at, stop = starts[-1], at - 1
        return tuple(path)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self._parts(text):
            if part in self.added:
                ids.append(self.added[part])
                continue
            for word in WORDS.findall(part):
                path = self.paths.get(word)
                if path is None:
                    if len(self.paths) >= REMEMBERED:
                        self.paths.clear()
                    path = self.encode_word(word.encode())
                    if len(word) <= 64:
                        self.paths[word] = path
                ids += path
        return ids

    def _parts(self, text: str) -> list[str]:
        if not any(token in text for token in self.added):
            return [text]
        return [p for p in regex.split("(" + "|".join(map(regex.escape, self.added)) + ")", text) if p]

    def decode(self, ids: list[int]) -> str:
        """Emit each arc's label; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


def _bytes_of_symbols() -> dict[str, int]:
    """Byte-level vocabularies spell printable Latin-1 bytes as themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_merges(path: str) -> tuple[dict[str, int], list[tuple[str, str]], dict[str, int]]:
    """Vocabulary, merges in order and added tokens of a tokenizer file in JSON."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"]]
    return stored["model"]["vocab"], merges, {t["content"]: t["id"] for t in stored.get("added_tokens", [])}


_compiled: dict[int, Automaton] = {}


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Add the tokens of every whole text, and of what they decode to, as digests.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256``, and with ``keep_ids`` the list ``token_ids``; columns of
    those names are replaced.  Null and empty texts have no tokens.  ``tokenizer``
    is read where the job starts; its merges are sent to the executors.
    """
    rules = docs.sparkSession.sparkContext.broadcast(read_merges(tokenizer))
    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * keep_ids

    @F.pandas_udf(fields)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        key = rules.id if hasattr(rules, "id") else id(rules)
        automaton = _compiled.get(key)
        if automaton is None:
            _compiled.clear()
            automaton = _compiled[key] = Automaton(*rules.value)
        for batch in batches:
            rows = []
            for value in batch:
                ids = automaton.encode(value or "")
                listed = hashlib.sha256(",".join(map(automaton.names.__getitem__, ids)).encode()).hexdigest()
                decoded = hashlib.sha256(automaton.decode(ids).encode()).hexdigest()
                rows.append((len(ids), listed, decoded) + (ids,) * keep_ids)
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * keep_ids)

    names = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * keep_ids
    tagged = docs.withColumn("__encoded", encoded(docs[text]))
    return tagged.withColumns({name: F.col("__encoded")[name] for name in names}).drop("__encoded")

"""Personal data in texts: direct identifiers, and terms that reveal them.

A term that occurs near an identifier in several different contexts, and seldom
elsewhere, gives the identifier away even where it is masked.  How much it does is
the pointwise mutual information of the two over the whole corpus, measured
against the information content of the identifier itself.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimepanel.session import scratch_table_dir

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W_]{3,}")
#: Terms counted by a task before it hands its counts on.
HELD_TERMS = 200_000
#: Texts whose terms are listed at once; their lists take several times the room of the texts.
ROWS_AT_ONCE = 500
MENTIONS = "entity long, context long, term string, texts long"
SPANS = "array<struct<kind string, start int, stop int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Goes from one @ to the next, so that long words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by kind and then start; none for null and empty texts."""
    if not text:
        return []
    found = [("email", *span) for span in _emails(text)]
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for kind, pattern, least, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                found.append((kind, *match.span()))
    return found


def _terms(text: str, spans: list[tuple[str, int, int]]) -> list[re.Match]:
    """The terms of a text outside its identifiers."""
    covered = sorted((start, stop) for _, start, stop in spans)
    return [m for m in TERM.finditer(text) if not _overlaps(m.span(), covered)]


def _distinct_terms(text: str | None) -> set[str]:
    """The terms of a text outside its identifiers, in small letters."""
    spans = identifiers(text)
    return {t.lower() for t in ({m[0] for m in _terms(text, spans)} if spans else set(TERM.findall(text or "")))}


def _mentions(text: str, spans: list[tuple[str, int, int]], window: int) -> Iterator[tuple]:
    """Each identifier's contexts and the terms in them, at most ``window`` terms away.

    The empty term stands for the identifier alone.  ``texts`` is 1 where the text
    has the pair for the first time, so that its sum counts texts.
    """
    terms = _terms(text, spans)
    starts = [m.start() for m in terms]
    seen = set()
    for kind, start, stop in spans:
        value = text[start:stop].lower() if kind in ("email", "ip") else re.sub("[^0-9]", "", text[start:stop])
        near = [m[0].lower() for m in terms[max(0, bisect_left(starts, start) - window) : bisect_left(starts, stop) + window]]
        entity = xxhash.xxh64_intdigest(f"{kind}:{value}".encode()) - (1 << 63)
        context = xxhash.xxh64_intdigest(" ".join(near).encode()) - (1 << 63)
        for term in {"", *near}:
            yield entity, context, term, int((entity, term) not in seen)
            seen.add((entity, term))


def _overlaps(span: tuple[int, int], covered: list[tuple[int, int]]) -> bool:
    """Whether a span meets one of the covered ones before or at its end; these are in order of start."""
    i = bisect_right(covered, (span[1], -1))
    return any(stop > span[0] for _, stop in covered[max(0, i - 4) : i])


def revealing_terms(
    docs: DataFrame, window: int = 5, generalise: float = 0.8, remove: float = 0.95, text: str = "text"
) -> DataFrame:
    """Terms that reveal an identifier wherever they stand: ``term`` and ``action``.

    What a term reveals is estimated from the identifier's mentions, ``window`` terms
    to each side.  All shares are shares of documents, copies included.  How often the
    identifier comes with the term is estimated with one of their different contexts
    left out: a single context, however often copied, shows nothing, and two are
    enough for a term found nowhere else.
    ``action`` is ``removed`` where a term gives away at least the ``remove`` share of
    an identifier's information, else ``generalised`` from ``generalise`` on.
    """

    def mentioned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [m for t in batch["text"] if (s := identifiers(t)) for m in _mentions(t, s, window)]
            yield pd.DataFrame(rows, columns=["entity", "context", "term", "texts"])

    counted = _written(
        docs.select(F.col(text).alias("text")).mapInPandas(mentioned, MENTIONS)
        .groupBy("entity", "term", "context").agg(F.sum("texts").alias("texts"))
        .groupBy("entity", "term").agg(F.sum("texts").alias("both"), F.count("*").alias("contexts"))
        .where("contexts > 1"),
        "identifier-contexts",
    )
    pairs = counted.where("term != ''")
    uses = counted.where("term = ''").select("entity", F.col("both").alias("uses"))
    total = docs.count()
    # both / texts without the documents of a context of mean size.
    likely = F.col("both") * (F.col("contexts") - 1) / (F.col("texts") * F.col("contexts") - F.col("both"))
    # p(entity | term) / p(entity), in bits, over the bits of the entity.
    gained = F.log2(likely * total / F.col("uses"))
    return (
        pairs.join(uses, "entity").join(term_frequencies(docs, pairs.select("term").distinct(), text), "term")
        .withColumn("share", gained / F.log2(F.lit(float(total + 1)) / F.col("uses")))
        .where(F.col("share") >= generalise)
        .groupBy("term").agg(F.max(F.when(F.col("share") >= remove, "removed").otherwise("generalised")).alias("action"))
    )


def term_frequencies(docs: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """In how many texts each of the ``terms`` occurs outside identifiers; tasks add up their own texts first."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for value in batch["text"]:
                held.update(_distinct_terms(value))
                if len(held) >= HELD_TERMS:
                    yield pd.DataFrame(held.items(), columns=["term", "texts"])
                    held.clear()
        yield pd.DataFrame(held.items(), columns=["term", "texts"])

    rows = docs.select(F.col(text).alias("text")).mapInPandas(counted, "term string, texts long")
    return rows.join(terms, "term", "left_semi").groupBy("term").agg(F.sum("texts").alias("texts"))


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``id`` and its ``identifiers`` and ``terms``: arrays of kind, start and end in code points.

    Null and empty texts have none; an empty table gives an empty result.
    """

    @F.pandas_udf(f"struct<identifiers {SPANS}, terms {SPANS}>")
    def spans(texts: pd.Series, actions: pd.Series) -> pd.DataFrame:
        found = [identifiers(t) for t in texts]
        terms = [_revealing(t, s, own) for t, s, own in zip(texts, found, actions)]
        listed = ([[dict(kind=k, start=a, stop=b) for k, a, b in s] for s in column] for column in (found, terms))
        return pd.DataFrame(dict(zip(("identifiers", "terms"), (pd.Series(c, dtype=object) for c in listed))))

    found = _with_actions(docs.select(id, text), id, text).select(id, spans(text, "__actions").alias("found"))
    return found.select(id, "found.identifiers", "found.terms")


def _with_actions(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``docs`` with ``__actions``: the revealing terms that each text has, as ``kind:term``; null for none."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, texts = batch.slice(at, ROWS_AT_ONCE).columns
                found = pa.array([list(_distinct_terms(t)) for t in texts.to_pylist()], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([ids, found], names=["__id", "terms"])

    revealing = _written(revealing_terms(docs, text=text), "revealing-terms")
    listed = docs.select(id, text).mapInArrow(terms, f"__id {docs.schema[id].dataType.simpleString()}, terms array<string>")
    held = listed.select("__id", F.explode("terms").alias("term")).join(revealing, "term")
    actions = held.groupBy("__id").agg(F.collect_set(F.concat_ws(":", "action", "term")).alias("__actions"))
    found = _written(actions, "documents-with-revealing-terms")
    return docs.join(found, docs[id].eqNullSafe(found["__id"]), "left").drop("__id")


def _written(table: DataFrame, name: str) -> DataFrame:
    """The table written and read again: its known size lets Spark choose how to join it."""
    path = scratch_table_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _revealing(text: str | None, spans: list[tuple[str, int, int]], actions) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every place of the revealing terms in a text."""
    if actions is None or not len(actions):
        return []
    kinds = {term: kind for kind, term in (a.split(":", 1) for a in actions)}
    return [(kinds[term], *m.span()) for m in _terms(text or "", spans) if (term := m[0].lower()) in kinds]


def sanitise(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace identifiers by their kind, as in ``[EMAIL]``, generalise revealing terms to ``[TERM]`` or remove them.

    All columns stay; null texts stay null.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series, actions: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, own) for t, own in zip(texts, actions)], dtype=object)

    return _with_actions(docs, id, text).withColumn(text, masked(text, "__actions")).drop("__actions")


def _masked(text: str | None, actions) -> str | None:
    if not text:
        return text
    found = identifiers(text)
    spans = [(a, b, f"[{kind.upper()}]") for kind, a, b in found]
    spans += [(a, b, "" if kind == "removed" else "[TERM]") for kind, a, b in _revealing(text, found, actions)]
    parts, at = [], 0
    for start, stop, label in sorted(spans):
        if start >= at:
            parts += [text[at:start], label]
        elif stop > at:
            parts.append(label)
        at = max(at, stop)
    return "".join(parts) + text[at:]


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

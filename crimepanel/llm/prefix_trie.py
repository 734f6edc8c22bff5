"""A trie of conversations that share their first turns, by fingerprints that can be joined.

A sequence of turns has a fingerprint for each of four primes: the sum of its
turns' hashes, each times a power of a fixed factor that stands for its place.
The fingerprint of two sequences after each other follows from those of the parts
(:func:`joined`), so conversations put together from parts are never written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crimepanel.session import stored_table

#: The largest primes below 2^31; products of two residues fit into a long.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
#: Most turns that a conversation takes from its base.
LONGEST_HEAD = 5
#: Turn numbers in a stretch of a conversation, which one task puts in order.
STRETCH = 1024
NODE = ["depth", "x", "y"]


def factors(seed: int) -> list[int]:
    return [2 + int.from_bytes(hashlib.sha256(f"{seed}:{k}".encode()).digest()[:8]) % (p - 3) for k, p in enumerate(PRIMES)]


def power(factor: int, exponent: Column, prime: int) -> Column:
    """``factor`` to a power below 2^32, digit by digit in base 16."""
    result = F.lit(1).cast("long")
    for shift in range(0, 32, 4):
        digits = F.array(*(F.lit(pow(factor, n << shift, prime)).cast("long") for n in range(16)))
        result = result * F.get(digits, F.shiftright(exponent, shift).bitwiseAND(F.lit(15)).cast("int")) % prime
    return result


def joined(first: Column, turns: Column, second: Column, factor: int, prime: int) -> Column:
    """The fingerprint of a sequence of ``turns`` turns followed by another."""
    return (first + power(factor, turns, prime) * second) % prime


def _packed(residues: list[Column]) -> list[Column]:
    """Four residues in two longs."""
    return [F.shiftleft(a, 31).bitwiseOR(b) for a, b in (residues[:2], residues[2:])]


def _unpacked(x: Column, y: Column) -> list[Column]:
    return [part for both in (x, y) for part in (F.shiftright(both, 31), both.bitwiseAND(F.lit((1 << 31) - 1)))]



def stored_turns(turns: DataFrame, seed: int) -> DataFrame:
    """Every turn with its place ``at`` in its conversation and the fingerprint and length of all up to it.

    ``turns`` has ``conv``, ``turn``, ``role`` and ``text``.  Equal turn numbers are
    ordered by role and text: by its first 64 characters, then by the hash of all
    of it.  Long conversations are worked out in stretches and joined.
    """
    lanes = range(len(PRIMES))
    hashed = turns.select(
        "conv", "turn", "role", F.substring("text", 1, 64).alias("start"), F.floor(F.col("turn") / STRETCH).alias("stretch"),
        F.char_length("text").cast("long").alias("length"),
        *(F.pmod(F.xxhash64(F.lit(seed), F.lit(k), "role", "text"), F.lit(PRIMES[k])).alias(f"a{k}") for k in lanes),
    )
    order = Window.partitionBy("conv", "stretch").orderBy("turn", "role", "start", *(f"a{k}" for k in lanes))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    term = {f"t{k}": F.col(f"a{k}") * power(b, F.col("at"), PRIMES[k]) % PRIMES[k] for k, b in enumerate(factors(seed))}
    placed = hashed.withColumn("at", (F.row_number().over(order) - 1).cast("long")).withColumns(term)
    summed = placed.select(
        "conv", "stretch", "at", "length", *(f"a{k}" for k in lanes), F.sum("length").over(so_far).alias("chars"),
        *((F.sum(f"t{k}").over(so_far) % PRIMES[k]).alias(f"f{k}") for k in lanes),
    )

    before = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = placed.groupBy("conv", "stretch").agg(
        F.count("*").alias("turns"), F.sum("length").alias("length"), *((F.sum(f"t{k}") % PRIMES[k]).alias(f"s{k}") for k in lanes)
    ).withColumns({"turns": F.sum("turns").over(before), "chars": F.sum("length").over(before)})
    shifted = {
        f"s{k}": power(b, F.coalesce("turns", F.lit(0)), PRIMES[k]) * F.col(f"s{k}") % PRIMES[k] for k, b in enumerate(factors(seed))
    }
    later = stretches.withColumns(shifted).select(
        "conv", "stretch", F.col("turns").alias("earlier"), F.col("chars").alias("earlier_chars"),
        *((F.sum(f"s{k}").over(before) % PRIMES[k]).alias(f"e{k}") for k in lanes),
    ).where("earlier > 0")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    # A null stretch comes first, so it has nothing before it and needn't match.
    return summed.join(later, ["conv", "stretch"], "left").select(
        "conv", (F.col("at") + zero("earlier")).alias("at"), "length", (F.col("chars") + zero("earlier_chars")).alias("chars"),
        *(f"a{k}" for k in lanes),
        *(joined(zero(f"e{k}"), zero("earlier"), F.col(f"f{k}"), b, PRIMES[k]).alias(f"f{k}") for k, b in enumerate(factors(seed))),
    )


def rebuilt_prefixes(stored: DataFrame, seed: int, head: Column, base: Column) -> DataFrame:
    """Every prefix of every rebuilt conversation: its fingerprint, and the hash and length of its last turn.

    Conversation ``conv`` takes the first ``head`` turns of conversation ``base`` and
    its own turns after as many.  The empty prefix has depth 0.
    """
    lanes = range(len(PRIMES))
    first = stored.where(F.col("at") < LONGEST_HEAD).groupBy("conv").agg(F.sort_array(F.collect_list(F.struct(
        "at", "length", "chars", *(f"a{k}" for k in lanes), *(f"f{k}" for k in lanes)
    ))).alias("opening"))
    plans = (
        first.withColumns({"head": head.cast("int"), "base": base})
        .join(first.select(F.col("conv").alias("base"), F.col("opening").alias("lent")), "base", "left")
        .withColumn("taken", F.least("head", F.coalesce(F.size("lent"), F.lit(0))))
    )

    def upto(opening: str, turns: str, field: str) -> Column:
        return F.coalesce(F.get(opening, F.col(turns) - 1)[field], F.lit(0))

    def rows(depth: Column, part, fingerprint: list[Column], chars: Column) -> list[Column]:
        x, y = _packed(fingerprint)
        u, v = _packed([part(f"a{k}") for k in lanes])
        return [F.col("conv"), depth.cast("long").alias("depth"), x.alias("x"), y.alias("y"), u.alias("u"), v.alias("v"),
                part("length").alias("length"), chars.alias("chars")]

    lent = F.col("lent_turn")
    heads = plans.select("conv", F.explode(F.slice("lent", F.lit(1), F.col("taken"))).alias("lent_turn")).select(
        *rows(lent["at"] + 1, lambda c: lent[c], [lent[f"f{k}"] for k in lanes], lent["chars"])
    )
    cuts = plans.select(
        "conv", "head", "taken", upto("lent", "taken", "chars").alias("lent_chars"), upto("opening", "head", "chars").alias("cut_chars"),
        *(upto("lent", "taken", f"f{k}").alias(f"l{k}") for k in lanes), *(upto("opening", "head", f"f{k}").alias(f"c{k}") for k in lanes),
    )
    # Own turns move up by as many places as the base is too short for.
    back = [F.get(F.array(*(F.lit(pow(b, -n, PRIMES[k])).cast("long") for n in range(LONGEST_HEAD + 1))), F.col("head") - F.col("taken"))
            for k, b in enumerate(factors(seed))]
    own = [(F.col(f"l{k}") + back[k] * F.pmod(F.col(f"f{k}") - F.col(f"c{k}"), F.lit(PRIMES[k]))) % PRIMES[k] for k in lanes]
    tails = stored.join(cuts, "conv").where(F.col("at") >= F.col("head")).select(*rows(
        F.col("at") - F.col("head") + F.col("taken") + 1, F.col, own, F.col("lent_chars") + F.col("chars") - F.col("cut_chars")
    ))
    none = F.lit(0).cast("long")
    root = first.select("conv", *(none.alias(c) for c in heads.columns[1:]))
    return root.unionByName(heads).unionByName(tails)


def _are_distinct(turns: DataFrame, seed: int) -> bool:
    """Whether every hash stands for one role and text; equal turns are merged before they move."""
    same = [F.pmod(F.xxhash64(F.lit(seed), F.lit(k), "role", "text"), F.lit(p)) for k, p in enumerate(PRIMES)]
    texts = turns.groupBy("role", "text").agg(F.count("*")).select(*_packed(same))
    return texts.groupBy(*texts.columns).count().where("count > 1").isEmpty()


def _digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of its ``conv`` ids in order; a task reads them as a stream and keeps none."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, convs in ((*k, part["conv"]) for k, part in batch.groupby(NODE, sort=False)):
                text = ",".join(map(str, convs)).encode()
                if key == node:
                    digest.update(b"," + text)
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(text)
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    ordered = ends.select(*NODE, "conv").repartition(*NODE).sortWithinPartitions(*NODE, "conv")
    return ordered.mapInPandas(listed, "depth long, x long, y long, ends_sha256 string")


def prefix_trie(
    conversations: DataFrame, head: Column, base: Column, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """The trie of all conversations after each took its first turns from another one.

    ``head`` (0 to 5) and ``base`` are worked out from the column ``conv``: a
    conversation takes the first ``head`` turns of conversation ``base``, all if that
    has fewer and none if it doesn't exist, and then its own turns after its first
    ``head``.  Turns are ordered by number, null first; null roles and texts count as
    empty; rows without a conversation id take no part.

    Returns a row for each different sequence of first turns, the empty one
    included: ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (characters that
    needn't be stored or read again in its subtree) and ``ends_sha256`` (of the ids
    that end there).  An empty table gives no rows.

    Sequences are told apart by fingerprints.  Where two different turns or prefixes
    share one, which is checked, all is done again with other factors.
    """
    turns = conversations.where(F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("conv"), F.col(turn).alias("turn"),
        *(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))),
    )
    for seed in count():
        if not _are_distinct(turns, seed):
            continue
        stored = stored_table(stored_turns(turns, seed), "turns")
        prefixes = stored_table(rebuilt_prefixes(stored, seed, head, base), "prefixes")
        # Members agree in their last turn and so, by their fingerprint, in those before.
        nodes = stored_table(prefixes.groupBy(*NODE).agg(
            F.min("conv").alias("owner"), F.count("*").alias("n_convs"), F.min("u").alias("u"), F.min("v").alias("v"),
            ((F.min("u") == F.max("u")) & (F.min("v") == F.max("v"))).alias("sound"),
        ), "nodes")
        if nodes.where("not sound").isEmpty():
            return _described(nodes, prefixes, seed)


def _described(nodes: DataFrame, prefixes: DataFrame, seed: int) -> DataFrame:
    fingerprint, last = _unpacked(F.col("x"), F.col("y")), _unpacked(F.col("u"), F.col("v"))
    before = [
        F.pmod(f - a * power(b, F.col("depth") - 1, p) % p, F.lit(p)) for f, a, b, p in zip(fingerprint, last, factors(seed), PRIMES)
    ]
    px, py = _packed(before)
    parents = nodes.where("depth > 0").select(*NODE, (F.col("depth") - 1).alias("pd"), px.alias("px"), py.alias("py"))
    parents = stored_table(parents, "parents")
    children = parents.groupBy(F.col("pd").alias("depth"), F.col("px").alias("x"), F.col("py").alias("y")).agg(F.count("*").alias("n_children"))
    tree = stored_table(
        nodes.drop("u", "v", "sound").join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "tree"
    )

    # A node belongs to its smallest member, which then owns all the nodes below on its own way.
    own = F.col("owner") == F.col("conv")
    convs = prefixes.join(tree, NODE).groupBy("conv").agg(
        F.max("depth").alias("turns"), F.count_if(own & (F.col("n_children") == 0)).alias("leaves"),
        F.coalesce(F.max(F.when(~own, F.col("chars"))), F.lit(0)).alias("shared"),
    )
    placed = prefixes.join(stored_table(convs, "members"), "conv")
    below = placed.groupBy(*NODE).agg(
        F.sum("leaves").alias("n_leaves"),
        F.sum(F.greatest(F.lit(0), F.col("shared") - F.col("chars") + F.col("length"))).alias("saved_tokens"),
    )
    owners = parents.join(
        tree.select(F.col("depth").alias("pd"), F.col("x").alias("px"), F.col("y").alias("py"), F.col("owner").alias("parent_conv_id")),
        ["pd", "px", "py"],
    ).select(*NODE, "parent_conv_id")
    return (
        tree.join(below, NODE).join(owners, NODE, "left").join(_digests(placed.where("depth = turns")), NODE, "left")
        .select(
            F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )

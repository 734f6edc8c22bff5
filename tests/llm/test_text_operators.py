"""Text operators against plain versions; all texts, names and numbers are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crimepanel.llm import bottom_k, bpe, language_model, personal_data, simhash, toxicity
from crimepanel.llm.main_text import extract_main_text, main_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string"
WORDS = "river stone light market garden winter letter number window yellow silver copper forest island bridge".split()


def prose(seed, n=120):
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) + chance.choice("aeiou") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1)
    texts = [None, "", " \t\n", "one", "Two Words", base, base, base.upper(), base + " end", prose(2), prose(3, 20_000), "é" * 5000]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_equal_all_pairs(spark):
    base = prose(5, 300).split()
    chance, texts = random.Random(3), []
    for i in range(150):
        words = list(base if i % 2 else prose(i, 60).split())
        words[chance.randrange(len(words))] = f"w{i % 40}"
        texts.append(" ".join(words))
    prints = np.array([simhash.simhash(t, 3) for t in texts]).view(np.uint64)
    group = list(range(len(texts)))
    for _ in texts:
        for i, p in enumerate(prints):
            near = np.flatnonzero(np.bitwise_count(prints ^ p) <= 3)
            group[i] = min(group[j] for j in near)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for cell_rows in (2000, 7):
        found = {r.doc_id: r.component_id for r in simhash.near_duplicates(table, cell_rows=cell_rows).collect()}
        assert found == dict(enumerate(group))


def test_near_duplicates_of_odd_rows(docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(found) == docs.count()
    assert {found[i].component_id for i in (0, 1, 2)} == {0} and found[0].fingerprint == "0" * 16
    assert {found[i].component_id for i in (5, 6, 7)} == {5}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_automaton_encodes_as_the_tokenizers_library(tokenizer):
    from tokenizers import Tokenizer

    known, automaton, chance = Tokenizer.from_file(tokenizer), bpe.Automaton(*bpe.read_merges(tokenizer)), random.Random(9)
    texts = ["", "aaaa aaaaaaa", "It's they'll  \n\n x", "a<|endoftext|> b", "½ ٣٤ 你好 😀 \x1c\x85", "-" * 3000, "ab" * 3000]
    texts += ["".join(chance.choice("abcdeinrst '\n-.09éß你") for _ in range(80)) for _ in range(400)]
    for text in texts:
        ids = known.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text) == ids
        assert automaton.decode(ids) == known.decode(ids, skip_special_tokens=False) == text


def test_encoded_documents_keep_rows_and_columns(docs, tokenizer):
    encoded = bpe.encode_documents(docs.withColumn("n_tokens", F.lit("old")), tokenizer, keep_ids=True)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert rows[0].n_tokens == rows[1].n_tokens == 0 and rows[0].token_ids == []
    assert rows[5].ids_sha256 == rows[6].ids_sha256 and rows[5].component_id == "x"
    assert all(r.n_tokens == len(r.token_ids) for r in rows.values())


def test_sketches_estimate_and_merge(spark):
    left, right = prose(11, 3000), prose(12, 1500)
    both = spark.createDataFrame([(left, left[:9000] + right, None, "")], "a string, b string, c string, d string")
    a, b = bottom_k.sketch(F.col("a"), 256), bottom_k.sketch(F.col("b"), 256)
    row = both.select(
        bottom_k.resemblance(a, b, 256).alias("like"), bottom_k.containment(a, a, 256).alias("whole"),
        bottom_k.distinct_shingles(a, 256).alias("size"), bottom_k.merged(a, b, 256).alias("merged"),
        bottom_k.sketch(F.concat_ws(" ", F.lit(None)), 256).alias("none"),
        bottom_k.resemblance(bottom_k.sketch(F.col("c")), bottom_k.sketch(F.col("d"))).alias("empty"), a.alias("a"),
    ).first()

    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    one, two = shingles(left), shingles(left[:9000] + right)
    assert abs(row.like - len(one & two) / len(one | two)) < 0.12
    assert row.whole == 1 and abs(row["size"] / len(one) - 1) < 0.25
    assert row.none == [] and row.empty == 1 and set(row.merged) >= set(row.merged) & set(row.a) and len(row.merged) == 256


def test_next_rows_cross_runs(spark):
    ids = [3, 4, 9, 100, 101, 5000, 5001, 5002]
    table = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    for runs in (1, 3, 50):
        found = {r.doc_id: r.next_text for r in bottom_k.with_next(table, ["text"], runs=runs).collect()}
        assert found == {i: str(j) for i, j in zip(ids, ids[1:] + ids[:1])}
    assert bottom_k.with_next(table.limit(0), ["text"]).count() == 0


def test_main_text_leaves_the_frame_out():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice"><p>We use cookies, many, many, many cookies on this page.</p></div>
    <div id=main><h1>Head &amp; line</h1><p>First   part, with commas, <b>and bold<br>break.<p>Second &eacute;.</div>
    <div class=comments><p>Nice, really, really, really nice article, thank you, all of you.</p></div>
    <footer>&copy; x</footer></body></html>"""
    assert main_text(page) == "Head & line First part, with commas, and bold break. Second é."
    assert main_text(None) == main_text("") == main_text("<nav>menu</nav>") == ""
    assert main_text("plain < text") == "plain < text"
    assert main_text("<div>" * 3000 + "<p>deep</p>") == "deep"


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_keeps_short_parts_of_the_article(tag):
    long = "".join(f"<p>{prose(i, 50)}</p>" for i in range(10))
    page = f"""<body><nav><a href=/>Home</a></nav><h1>Title</h1><{tag}>Lead.<section>{long}</section><h3>Aside</h3><p>Short.</p>
    <section><h2><a href=#b>Second</a></h2><p>One brief paragraph.</p></section><pre>x = 1</pre><blockquote>Said.</blockquote>
    <ul><li><a href=/1>More news</a><li><a href=/2>Other news</a></ul></{tag}><footer>c</footer></body>"""
    text = " ".join(prose(i, 50) for i in range(10))
    assert main_text(page) == f"Title Lead. {text} Aside Short. Second One brief paragraph. x = 1 Said."


def test_main_text_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, None), (2, "<p>a</p>"), (2, "<p>a</p>")], "page_id long, html string")
    assert sorted(r[0] for r in pages.select(extract_main_text(pages)).collect()) == ["", "a", "a"]


def test_identifiers_match_their_patterns():
    text = "a@b.com_c@d.org x@y +49 (30) 1234567, 4111 1111 1111 1111 or 4111111111111112; 10.0.0.255 10.0.0.256 1.2.3.4.5"
    found = [(k, text[a:b]) for k, a, b in personal_data.identifiers(text)]
    assert found == [
        ("email", "a@b.com"), ("email", "_c@d.org"), ("ip", "10.0.0.255"), ("ip", "1.2.3.4"),
        ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567"),
    ]
    assert personal_data.identifiers(None) == [] and personal_data.identifiers("9" * 100_000 + "@" * 1000) == []


def test_terms_that_reveal_an_identifier_are_masked(spark):
    rows = [(i, f"{prose(i, 9)} captain zebulon writes from ann@home.org {prose(i + 50, 9)}") for i in range(5)]
    rows += [(100 + i, f"{prose(i + 100, 30)} captain from writes") for i in range(60)] + [(7, None), (8, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("terms", F.lit("kept"))
    clean = {r.doc_id: r for r in personal_data.sanitise(table).collect()}
    assert "[EMAIL]" in clean[0].text and "zebulon" not in clean[0].text and "captain" in clean[0].text
    assert clean[100].text == dict(rows)[100] and clean[7].text is None and clean[8].text == "" and clean[0].terms == "kept"
    found = {r.doc_id: r for r in personal_data.find_personal_data(table.drop("terms")).collect()}
    assert len(found) == len(rows) and len(found[0].identifiers) == 1 and found[0].terms and not found[100].terms


def test_copies_do_not_hide_a_revealing_term(spark):
    """The name and the address are made up for the test."""
    texts = [f"{prose(i, 9)} zebulon ann@home.org {prose(i + 50, 9)}" for i in range(3)]
    rows = list(enumerate(texts + texts[:1] * 60 + [prose(i + 100, 30) for i in range(700)]))
    clean = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string"))
    assert clean.where("text like '%zebulon%'").count() == 0


def test_revealing_terms_are_masked_wherever_they_stand(spark):
    """The name and the address are made up for the test."""
    texts = [f"Zebulon {prose(i, 20)} zebulon ann@home.org {prose(i + 50, 9)}" for i in range(6)]
    rows = list(enumerate([*texts, f"{prose(90, 9)} ZEBULON {prose(91, 9)}", *(prose(i + 100, 30) for i in range(500))]))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert personal_data.sanitise(table).where("lower(text) like '%zebulon%'").count() == 0
    found = {r.doc_id: [rows[r.doc_id][1][t.start : t.stop] for t in r.terms] for r in personal_data.find_personal_data(table).collect()}
    assert found[0] == ["Zebulon", "zebulon"] and found[6] == ["ZEBULON"] and not found[7]


def test_two_contexts_are_enough_for_a_term_found_nowhere_else(spark):
    """The names and addresses are made up for the test."""
    texts = [f"{prose(i, 9)} zebulon ann@home.org {prose(i + 50, 9)}" for i in range(2)]
    texts += [f"{prose(7, 9)} quibble bob@home.org {prose(8, 9)}"] * 3 + [prose(i + 100, 30) for i in range(500)]
    clean = personal_data.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert clean.where("text like '%zebulon%'").count() == 0
    assert clean.where("text like '%quibble [EMAIL]%'").count() == 3
    assert clean.where("doc_id >= 5").exceptAll(clean.sparkSession.createDataFrame(list(enumerate(texts))[5:], clean.schema)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # The marked words stand in for insults.
    rows = [(i, prose(i, 60) + (f" {['blorgh', 'snarf'][i % 4 // 2]}" if i % 2 else "") + f" {prose(i + 9999, 20)}", i % 2) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.train(table.drop("toxic"), table.where("doc_id < 1500").select("doc_id", "toxic"))
    scored = table.select("doc_id", "toxic", toxicity.toxicity(table, weights).alias("score")).where("doc_id >= 1500").collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored)
    none = toxicity.train(table.drop("toxic"), table.select("doc_id", "toxic").limit(0))
    assert table.select(toxicity.toxicity(table, none)).first()[0] < 1e-9


def test_quality_keeps_clean_texts(spark):
    rows = [(i, prose(i), "en" if i % 9 else None) for i in range(200)]
    rows += [(1000 + i, "".join(random.Random(i).choice("#$%&@!|~^") for _ in range(300)), "en") for i in range(10)]
    rows += [(2000, None, "en"), (2001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = language_model.quality(table, table.where("doc_id < 100").select("doc_id"), group_bytes=30_000)
    kept = {r.doc_id: r.keep for r in judged.collect()}
    assert len(kept) == len(rows) and not any(kept[i] for i in kept if i >= 1000)
    assert sum(kept[i] for i in range(200)) >= 195
    assert all(r.keep for r in language_model.quality(table, table.select("doc_id").limit(0)).collect())
    assert language_model.quality(table.limit(0), table.select("doc_id")).count() == 0


def test_probabilities_sum_to_one_and_follow_the_formula(spark):
    """Every character after a seen, a half-seen and an unseen beginning, and pairs of one model by hand."""
    counted = Counter(g for i in range(20) for g in language_model.grams(prose(i)).tolist())
    counts = spark.createDataFrame([("m", g, n) for g, n in counted.items()], "model string, gram long, n long")
    seen = int(language_model.grams("river")[3]) >> 16
    begins = [seen, ord("#") << 32 | seen & 0xFFFFFFFF, ord("#") * (1 << 32 | 1 << 16 | 1)]
    wanted = spark.range(1 << 16).select(
        F.lit("m").alias("model"), F.explode(F.array(*(F.lit(b << 16) + F.col("id") for b in begins))).alias("gram")
    )
    known = language_model.probabilities(counts, wanted)
    sums = known.groupBy(F.shiftrightunsigned("gram", 16).alias("b")).agg(F.sum("p").alias("p"), F.count("*").alias("n")).collect()
    assert len(sums) == 3 and all(abs(r.p - 1) < 1e-9 and r.n == 1 << 16 for r in sums)

    def by_hand(gram, levels):
        if not levels:
            return 2.0**-16
        mask = (1 << 16 * len(levels)) - 1
        level, below = levels[-1], by_hand(gram, levels[:-1])
        times = [max(1, sum(n == c for n in level.values())) for c in (1, 2, 3, 4)]
        share = times[0] / (times[0] + 2 * times[1])
        off = [min(c - 0.05, max(0.05, c - (c + 1) * share * times[c] / times[c - 1])) for c in (1, 2, 3)]
        after = {g: n for g, n in level.items() if g >> 16 == (gram & mask) >> 16}
        if not after:
            return below
        freed = sum(off[min(n, 3) - 1] for n in after.values())
        own = after.get(gram & mask, 0)
        return ((own - off[min(own, 3) - 1] if own else 0) + freed * below) / sum(after.values())

    levels = [counted]
    for size in (3, 2, 1):
        levels.insert(0, Counter(g & (1 << 16 * size) - 1 for g in levels[0]))
    some = [*list(counted)[:5], begins[1] << 16 | ord("a"), begins[2] << 16 | ord("e")]
    asked = spark.createDataFrame([("m", g) for g in some], "model string, gram long")
    for r in language_model.probabilities(counts, asked).collect():
        assert abs(r.p / by_hand(r.gram, levels) - 1) < 1e-9


def test_words_are_split_at_ascii_white_space_only():
    assert simhash.simhash("a b", 3) == simhash.simhash("A\x0bB", 3) != simhash.simhash("a\x1cb", 3)
    assert not re.search("[A-Z]", simhash.LOWER.decode("latin-1"))

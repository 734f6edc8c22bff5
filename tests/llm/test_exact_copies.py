"""Exact duplicates against a plain grouping of the texts."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from crimepanel.llm import jobs
from crimepanel.llm.exact_copies import exact_copies


def plain_copies(docs):
    groups = {}
    for id, text in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(id)
    found = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = min(known) if known else None
        found += [(id, keep, len(ids), id == keep, hashlib.sha256(text.encode()).hexdigest()) for id in ids]
    return sorted(found, key=str)


def rows(df):
    return sorted((tuple(r) for r in df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()), key=str)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_whole_tables_group_as_by_their_texts(spark, data_dir, table):
    docs = spark.read.parquet(f"{data_dir}/{table}/documents.parquet").select("doc_id", "text").collect()
    assert rows(jobs.exact_copies_of_documents(spark, f"{data_dir}/{table}")) == plain_copies(docs)


ODD = [(4, "a  b"), (2, "a\tb"), (7, "a b "), (9, None), (8, ""), (None, "a b"), (5, "c"), (5, "c"), (None, "alone"), (1, "x" * 200_000), (3, "A b")]


def test_nulls_white_space_repeated_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumns({"hash": F.lit(1), "body": F.lit("b"), "keep_id": F.lit(0)})
    assert rows(exact_copies(docs)) == plain_copies(ODD)
    assert exact_copies(docs.limit(0)).count() == 0


def test_texts_of_one_hash_are_told_apart_by_their_bytes(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    weak = lambda text: F.substring(text, 1, 1)
    assert rows(exact_copies(docs, content_hash=weak)) == plain_copies(ODD)

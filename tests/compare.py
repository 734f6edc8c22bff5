"""Helpers that compare Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

PROJECT_TABLES = [
    "vde_raw", "classic_raw", "sidra_files", "mesh_features", "landed_files",
    "federal_units", "indicator_catalog", "indicator_aliases",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str, limit_report: int = 10) -> None:
    cols, expected = duckdb_rows(folder, sql)
    got_df = spark_df.select(*cols)
    got = [tuple(r) for r in got_df.collect()]
    a, b = normalized(got), normalized(expected)
    if a != b:
        only_spark = list((a - b).elements())[:limit_report]
        only_sql = list((b - a).elements())[:limit_report]
        raise AssertionError(
            f"{sum(a.values())} Spark rows vs {sum(b.values())} SQL rows\n"
            f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
        )

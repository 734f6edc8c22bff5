"""Newly landed workbook sheets: headers that drift from file to file, folded and checked per sheet.

A sheet lands as one row with its headers and one row per spreadsheet row with
its cells in header order.  Each sheet's headers are read once; the cells follow
by position, so any spelling and order of columns gives the same panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimepanel.functions.text import normalize_key
from crimepanel.operators.dimensions import broadcast_small
from crimepanel.plans import state as S
from crimepanel.plans.store import build_municipal_panel
from crimepanel.vocabulary import MUNICIPAL_REQUIRED, MUNICIPAL_VALUE_COLUMNS, STATE_REQUIRED


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def folded_header(name: Column) -> Column:
    """``'Data / Referência'`` → ``'data_referencia'``; null for a header that names nothing."""
    return F.nullif(F.regexp_replace(normalize_key(name), r"[\s/\-]+", "_"), F.lit(""))


def read_layouts(sheet_layouts: DataFrame) -> DataFrame:
    """Each sheet's folded headers, with the required ones it lacks and those it repeats.

    Columns: path, series, file_year, names (by position, null where a header is
    blank), found, missing, repeated, usable.
    """
    named = sheet_layouts.select("path", "series", "file_year", F.transform("header", folded_header).alias("names"))
    found = named.withColumn("found", F.filter("names", lambda n: n.isNotNull()))
    required = F.when(F.col("series") == "state", _texts(STATE_REQUIRED)).otherwise(_texts(MUNICIPAL_REQUIRED))
    repeats = F.filter("found", lambda n: F.size(F.filter("found", lambda other: other == n)) > 1)
    return found.select(
        "*",
        F.array_sort(F.array_except(required, "found")).alias("missing"),
        F.array_sort(F.array_distinct(repeats)).alias("repeated"),
    ).withColumn("usable", (F.size("missing") == 0) & (F.size("repeated") == 0))


def refused_sheet_layouts(sheet_layouts: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Sheets whose headers can't be used: what is missing, repeated and found, and the rows held back."""
    refused = read_layouts(sheet_layouts).where(~F.col("usable"))
    held_back = sheet_rows.groupBy("path").agg(F.count(F.lit(1)).alias("rows"))
    return refused.join(held_back, "path", "left").select(
        "path", "series", "missing", "repeated", "found", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def workbook_rows(sheet_layouts: DataFrame, sheet_rows: DataFrame, series: str, columns: list[str]) -> DataFrame:
    """Rows of the usable sheets of one series, with ``path``, ``file_year`` and the named columns as text.

    A column that the sheet lacks, and a cell that the row lacks, is null.
    """
    usable = read_layouts(sheet_layouts).where(F.col("usable") & (F.col("series") == series))
    places = usable.select("path", "file_year", *[(F.array_position("names", c) - 1).cast("int").alias(c) for c in columns])
    cells = sheet_rows.select("path", "cells").join(broadcast_small(places), "path")
    return cells.select("path", "file_year", *[F.get("cells", F.col(c)).alias(c) for c in columns])


def municipal_rows(sheet_layouts: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Usable municipal sheets as workbook rows; each sheet counts as the only publication of its file."""
    rows = workbook_rows(sheet_layouts, sheet_rows, "municipal", MUNICIPAL_REQUIRED + MUNICIPAL_VALUE_COLUMNS)
    return rows.withColumnRenamed("path", "source_file").withColumn("published_at", F.lit("1970-01-01").cast("timestamp"))


def readable_state_rows(rows: DataFrame, federal_units: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """State sheets without any row that a state panel build would refuse."""
    refused = S.rejected_state_rows(rows, federal_units, catalog, aliases).select("path").distinct()
    return rows.join(refused, "path", "left_anti")


def build_panel_from_sheets(
    spark: SparkSession,
    sheet_layouts: DataFrame,
    sheet_rows: DataFrame,
    federal_units: DataFrame,
    catalog: DataFrame,
    aliases: DataFrame,
    store_dir: str,
) -> DataFrame:
    """Store both panels that landed sheets give, and the refused sheets; return the municipal panel.

    ``<store_dir>/municipal`` is a panel store, ``<store_dir>/state`` holds the state
    panel and ``<store_dir>/refused_layouts`` the sheets whose headers can't be used.
    A sheet with usable headers but an unreadable state or date (in a state sheet also
    indicator) is left out whole and doesn't affect the others.
    """
    vocabulary = federal_units, catalog, aliases
    refused_sheet_layouts(sheet_layouts, sheet_rows).write.mode("overwrite").parquet(f"{store_dir}/refused_layouts")
    state = readable_state_rows(workbook_rows(sheet_layouts, sheet_rows, "state", STATE_REQUIRED), *vocabulary)
    S.build_state_panel(spark, state, *vocabulary, f"{store_dir}/state")
    return build_municipal_panel(spark, municipal_rows(sheet_layouts, sheet_rows), *vocabulary, f"{store_dir}/municipal")

"""Cell dictionary: read each distinct workbook cell once.

Workbook rows repeat a small set of state cells, indicator labels and date
cells millions of times.  Folding and parsing them per row costs several
regular-expression passes per row; instead one narrow scan collects the
distinct cells (partial aggregation keeps the shuffle tiny), they are read once
into a small table that is checkpointed in the shared checkpoint folder, and the
rows look their cells up with broadcast hash joins on the exact text.

The dictionary is bounded by the vocabulary in the files (spellings of states,
labels per file year, date spellings), not by the number of rows; its size is
still checked before each broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimepanel.functions.cleaning import reference_month
from crimepanel.operators.dimensions import broadcast_small
from crimepanel.operators.harmonize import harmonize_typologies, resolve_states
from crimepanel.session import stored_table

STATE_CELL, LABEL_CELL, DATE_CELL = "uf", "evento", "data_referencia"

def build_cell_dictionary(vde_raw: DataFrame, federal_units: DataFrame, catalog: DataFrame, aliases: DataFrame,
                          checkpoint: bool = True) -> DataFrame:
    """``(kind, file_year, raw, state, month, typology, category, measure, known)`` per distinct cell.

    ``kind`` is ``uf``, ``evento`` (keyed with its file year, since aliases may
    hold for one year only) or ``data_referencia``.
    """
    no_year = F.lit(None).cast("int")
    cells = vde_raw.select(
        F.explode(F.array(
            F.struct(F.lit(STATE_CELL).alias("kind"), no_year.alias("file_year"), F.col("uf").alias("raw")),
            F.struct(F.lit(LABEL_CELL).alias("kind"), F.col("file_year").cast("int").alias("file_year"), F.col("evento").alias("raw")),
            F.struct(F.lit(DATE_CELL).alias("kind"), no_year.alias("file_year"), F.col("data_referencia").alias("raw")),
        )).alias("cell")
    ).select("cell.*").where(F.col("raw").isNotNull()).distinct()
    with_state = resolve_states(cells, "raw", federal_units)
    labelled = harmonize_typologies(with_state, catalog, aliases, label_col="raw", year_col="file_year")
    out = labelled.select(
        "kind", "file_year", "raw",
        F.when(F.col("kind") == STATE_CELL, F.col("state")).alias("state"),
        F.when(F.col("kind") == DATE_CELL, reference_month("raw")).alias("month"),
        F.when(F.col("kind") == LABEL_CELL, F.col("typology")).alias("typology"),
        F.when(F.col("kind") == LABEL_CELL, F.col("category")).alias("category"),
        F.when(F.col("kind") == LABEL_CELL, F.col("measure")).alias("measure"),
        F.when(F.col("kind") == LABEL_CELL, F.col("known")).alias("known"),
    )
    return stored_table(out, "cells") if checkpoint else out


def _state_cells(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("kind") == STATE_CELL).select(F.col("raw").alias("__uf_raw"), "state")


def _date_cells(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("kind") == DATE_CELL).select(F.col("raw").alias("__date_raw"), F.col("month").alias("date"))


def _label_cells(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("kind") == LABEL_CELL).select(
        F.col("file_year").alias("__label_year"), F.col("raw").alias("__label_raw"),
        "typology", "category", "measure", "known",
    )


def state_map(cells: DataFrame) -> DataFrame:
    return broadcast_small(_state_cells(cells))


def date_map(cells: DataFrame) -> DataFrame:
    return broadcast_small(_date_cells(cells))


def label_map(cells: DataFrame) -> DataFrame:
    return broadcast_small(_label_cells(cells))


def with_state_and_date(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``state`` and ``date`` to workbook rows by exact cell lookup (null when unreadable)."""
    s, d = state_map(cells), date_map(cells)
    out = rows.join(s, rows["uf"] == s["__uf_raw"], "left").drop("__uf_raw")
    return out.join(d, out["data_referencia"] == d["__date_raw"], "left").drop("__date_raw")


def with_label(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``typology``, ``category``, ``measure`` and ``known`` by (file year, label) lookup."""
    lm = label_map(cells)
    j = rows.join(
        lm, (rows["file_year"] == lm["__label_year"]) & (rows["evento"] == lm["__label_raw"]), "left"
    ).drop("__label_year", "__label_raw")
    return j.withColumn("category", F.coalesce(F.col("category"), F.lit("other"))).withColumn(
        "known", F.coalesce(F.col("known"), F.lit(False))
    )

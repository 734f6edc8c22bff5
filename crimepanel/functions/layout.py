"""Workbook layout: folded headers, required columns and padded value columns.

Applied to each file's rows before stacking, so files whose headers drift
(case, accents, spaces, slashes, dashes) stack by name.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimepanel.functions.text import normalize_key_py
from crimepanel.vocabulary import (
    MUNICIPAL_OPTIONAL_COLUMNS,
    MUNICIPAL_REQUIRED,
    MUNICIPAL_VALUE_COLUMNS,
    STATE_REQUIRED,
)


class LayoutError(ValueError):
    """A workbook lacks required columns, or several of its headers mean the same."""


def fold_header(name: str) -> str:
    """``'Data Referência'`` → ``'data_referencia'``: folded, then spaces, ``/`` and ``-`` runs become ``_``."""
    return re.sub(r"[\s/\-]+", "_", normalize_key_py(name) or "")


def conform_layout(df: DataFrame, required: list[str], padded: list[str]) -> DataFrame:
    """Rename columns to their folded headers, check ``required`` and add absent ``padded`` ones as null text."""
    folded = [fold_header(c) for c in df.columns]
    repeated = sorted({c for c in folded if folded.count(c) > 1})
    if repeated:
        raise LayoutError(f"several headers mean {repeated}; found {df.columns}")
    renamed = df.toDF(*folded)
    missing = [c for c in required if c not in folded]
    if missing:
        raise LayoutError(f"missing required columns {missing}; found {folded}")
    out = renamed
    for c in padded:
        if c not in folded:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out


def conform_municipal_layout(df: DataFrame) -> DataFrame:
    """Conform a municipal workbook's rows; value and breakdown columns are padded."""
    return conform_layout(df, MUNICIPAL_REQUIRED, MUNICIPAL_VALUE_COLUMNS + MUNICIPAL_OPTIONAL_COLUMNS)


def conform_state_layout(df: DataFrame) -> DataFrame:
    """Conform the state workbook's rows; all five columns are required."""
    return conform_layout(df, STATE_REQUIRED, [])


def stack_files(parts: list[DataFrame]) -> DataFrame:
    """Stack conformed per-file tables of one series by column name, keeping duplicates."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out

"""Vocabulary harmonization: states and indicator labels.

The lookups are built from the caller's tables (federal units, indicator catalog,
aliases) and made unique on their join key, so a join never multiplies rows.
They are tiny and broadcast after a size check; the workbook rows are folded
once per row inside the JVM and probe them with a broadcast hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimepanel.functions.text import normalize_key, strip_ws
from crimepanel.operators.dimensions import broadcast_small
from crimepanel.vocabulary import UNKNOWN_CATEGORY

MUNICIPAL = "municipal"
STATE = "state"
# Category and measure of every state-series indicator.
STATE_SERIES_MEASURE = "occurrences"


def state_lookup(federal_units: DataFrame) -> DataFrame:
    """``(state_key, state)``: folded abbreviation and folded name of every unit.

    Unique on ``state_key``; should a name and an abbreviation ever fold alike,
    the smallest abbreviation wins.
    """
    keys = federal_units.select(
        F.explode(F.array(normalize_key("abbreviation"), normalize_key("name"))).alias("state_key"),
        F.col("abbreviation").alias("state"),
    )
    return keys.groupBy("state_key").agg(F.min("state").alias("state"))


def resolve_states(df: DataFrame, col: str | Column, federal_units: DataFrame, out: str = "state") -> DataFrame:
    """Add ``out``: the abbreviation whose folded form or folded name equals the folded cell.

    Null when nothing matches, blank text and nulls included.
    """
    c = F.col(col) if isinstance(col, str) else col
    lookup = broadcast_small(state_lookup(federal_units)).withColumnRenamed("state", out)
    keyed = df.withColumn("__state_key", normalize_key(c))
    return keyed.join(lookup, keyed["__state_key"] == lookup["state_key"], "left").drop("__state_key", "state_key")


def _series(df: DataFrame, series: str) -> DataFrame:
    return df.where(F.col("series") == series)


def global_label_lookup(catalog: DataFrame, aliases: DataFrame, series: str) -> DataFrame:
    """``(label_key, typology)`` for one series from year-free aliases and catalog names.

    An alias wins over a catalog name with the same key.  Unique on ``label_key``.
    """
    alias_rows = _series(aliases, series).where(F.col("file_year").isNull()).select(
        normalize_key("alias").alias("label_key"), "typology",
        F.lit(1).alias("priority"), F.col("alias_id").alias("rid"),
    )
    catalog_rows = _series(catalog, series).select(
        normalize_key("typology").alias("label_key"), "typology",
        F.lit(2).alias("priority"), F.col("indicator_id").alias("rid"),
    )
    both = alias_rows.unionByName(catalog_rows)
    return both.groupBy("label_key").agg(
        F.min_by("typology", F.struct("priority", "rid")).alias("typology")
    )


def yearly_alias_lookup(aliases: DataFrame, series: str) -> DataFrame:
    """``(file_year, label_key, typology)`` of aliases valid for one file year only."""
    rows = _series(aliases, series).where(F.col("file_year").isNotNull()).select(
        F.col("file_year").cast("int").alias("file_year"),
        normalize_key("alias").alias("label_key"), "typology", "alias_id",
    )
    return rows.groupBy("file_year", "label_key").agg(F.min_by("typology", "alias_id").alias("typology"))


def catalog_attributes(catalog: DataFrame, series: str) -> DataFrame:
    """``(typology, category, measure)`` of one series, unique on typology."""
    return _series(catalog, series).groupBy("typology").agg(
        F.min_by("category", "indicator_id").alias("category"),
        F.min_by("measure", "indicator_id").alias("measure"),
    )


def harmonize_typologies(
    df: DataFrame,
    catalog: DataFrame,
    aliases: DataFrame,
    label_col: str = "evento",
    year_col: str = "file_year",
) -> DataFrame:
    """Add ``typology``, ``category``, ``measure`` and ``known`` for municipal labels.

    Precedence: an alias for the row's file year, then a year-free alias, then a
    catalog name, all compared folded.  A label matching nothing keeps its text
    with edge white space removed, category ``other`` and a null measure (decided
    per row from the value cells by the panel build).
    """
    attrs = catalog_attributes(catalog, MUNICIPAL)
    yearly = yearly_alias_lookup(aliases, MUNICIPAL).withColumnRenamed("typology", "__t_year")
    glob = global_label_lookup(catalog, aliases, MUNICIPAL).withColumnRenamed("typology", "__t_glob")
    keyed = df.withColumn("__label_key", normalize_key(F.col(label_col)))
    joined = keyed.join(
        broadcast_small(yearly),
        (keyed[year_col] == yearly["file_year"]) & (keyed["__label_key"] == yearly["label_key"]),
        "left",
    ).drop(yearly["file_year"]).drop("label_key")
    joined = joined.join(
        broadcast_small(glob), joined["__label_key"] == glob["label_key"], "left"
    ).drop("label_key")
    canonical = F.coalesce(F.col("__t_year"), F.col("__t_glob"))
    joined = joined.withColumn("__canonical", canonical).drop("__t_year", "__t_glob", "__label_key")
    a = broadcast_small(attrs).select(
        F.col("typology").alias("__canonical_t"), F.col("category").alias("__cat"), F.col("measure").alias("__meas")
    )
    joined = joined.join(a, joined["__canonical"] == a["__canonical_t"], "left")
    known = F.col("__canonical").isNotNull()
    return joined.select(
        *[c for c in df.columns],
        F.when(known, F.col("__canonical")).otherwise(strip_ws(F.col(label_col))).alias("typology"),
        F.when(known, F.col("__cat")).otherwise(F.lit(UNKNOWN_CATEGORY)).alias("category"),
        F.when(known, F.col("__meas")).alias("measure"),
        known.alias("known"),
    )


def harmonize_classic(df: DataFrame, catalog: DataFrame, aliases: DataFrame, label_col: str = "tipo_crime") -> DataFrame:
    """Add ``typology``, ``category`` and ``measure`` for state-series labels.

    Strict vocabulary of the nine state indicators: an alias first, then a
    catalog name, compared folded; null when neither matches.  Every matched
    label, homicides included, is counted in ``occurrences``.
    """
    glob = global_label_lookup(catalog, aliases, STATE).withColumnRenamed("typology", "__t")
    keyed = df.withColumn("__label_key", normalize_key(F.col(label_col)))
    joined = keyed.join(broadcast_small(glob), keyed["__label_key"] == glob["label_key"], "left")
    matched = F.col("__t").isNotNull()
    return joined.select(
        *[c for c in df.columns],
        F.col("__t").alias("typology"),
        F.when(matched, F.lit(STATE_SERIES_MEASURE)).alias("category"),
        F.when(matched, F.lit(STATE_SERIES_MEASURE)).alias("measure"),
    )


def list_typologies(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each series' canonical indicators with category, measure and alias count."""
    counts = aliases.groupBy("series", "typology").agg(F.count(F.lit(1)).alias("n_aliases"))
    out = catalog.join(counts, ["series", "typology"], "left")
    return out.select(
        "series", "typology", "category", "measure",
        F.coalesce(F.col("n_aliases"), F.lit(0)).cast("bigint").alias("n_aliases"),
    )

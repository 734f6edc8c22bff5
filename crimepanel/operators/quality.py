"""Data-quality reports on the municipal panel, each returned as a DataFrame.

They explain empty filter results (state-total coverage, vocabulary per slice,
ambiguous names) and measure how well lookups match (population, codes,
unmapped labels).  All are grouped aggregations with partial aggregation;
collected sets are bounded by the vocabulary (indicators, 27 states).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimepanel.functions.text import place_key, strip_ws
from crimepanel.operators.harmonize import MUNICIPAL
from crimepanel.vocabulary import STATE_TOTAL_KEY


SUMMARY_SCHEMA = "state string, year int, typology string, name_key string, of_place boolean, rows long, total_rows long"


def summarise(panel: DataFrame, *by: str) -> DataFrame:
    """Small sums of a panel that the reports on coverage, vocabulary and names need.

    Two kinds of rows: one for each state, year and indicator, and one for each state
    and folded municipality (``of_place``).  ``total_rows`` are the state-total rows
    among ``rows``.  Summaries of parts of a panel may be stacked; ``by`` keeps parts apart.
    """
    rows = panel.select(*by, "state", F.year("date").cast("int").alias("year"), "typology", place_key(panel).alias("name_key"))
    rows = rows.withColumn("total", F.col("name_key") == STATE_TOTAL_KEY)
    slices, places = [*by, "state", "year", "typology"], [*by, "state", "name_key"]
    return rows.groupingSets([slices, places], *slices, "name_key").agg(
        (F.grouping("name_key") == 0).alias("of_place"), F.count("*").alias("rows"), F.count_if("total").alias("total_rows")
    )


def state_total_coverage(summary: DataFrame) -> DataFrame:
    """Per state, year and indicator: rows, whether state-total rows exist and whether only they do.

    A null municipality is not a state total.
    """
    total = F.sum("total_rows")
    return summary.where(~F.col("of_place")).groupBy("state", "year", "typology").agg(
        F.sum("rows").alias("rows"), (total > 0).alias("has_state_total"), (total == F.sum("rows")).alias("only_state_total")
    )


def slice_vocabulary(summary: DataFrame) -> DataFrame:
    """Per state and year: the sorted distinct indicators published, unknown labels included."""
    out = summary.where(~F.col("of_place")).groupBy("state", "year").agg(F.sort_array(F.collect_set("typology")).alias("typologies"))
    return out.withColumn("n_typologies", F.size("typologies").cast("int"))


def ambiguous_municipalities(summary: DataFrame) -> DataFrame:
    """Folded municipality names that occur in two or more states (state totals and nulls ignored)."""
    named = summary.where(F.col("of_place") & (F.col("name_key") != STATE_TOTAL_KEY))
    out = named.groupBy("name_key").agg(F.sort_array(F.collect_set("state")).alias("states"))
    return out.withColumn("n_states", F.size("states").cast("int")).where(F.col("n_states") > 1)


def unmatched_lookups(rated_with_codes: DataFrame) -> DataFrame:
    """Per state: yearly rows, rows without a population match and rows without a code.

    Expects ``population`` (null when unmatched) and ``municipality_code`` columns.
    """
    return rated_with_codes.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("population").isNull()).alias("no_population"),
        F.count_if(F.col("municipality_code").isNull()).alias("no_code"),
    )


def unmapped_indicators(harmonized: DataFrame) -> DataFrame:
    """Per file year, raw labels (edge spaces removed) that map to no canonical indicator, with row counts."""
    unknown = harmonized.where(~F.col("known") & F.col("evento").isNotNull())
    return unknown.groupBy(F.col("file_year").cast("int").alias("file_year"), strip_ws(F.col("evento")).alias("label")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def explain_empty_answers(panel: DataFrame, registry: DataFrame, catalog: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """For every known place and year, which indicators it reported and why the others find no rows.

    An indicator of the catalog is ``reported`` for the place, ``state_total_only`` if
    only its state reported a total, or ``unreported``.  ``other_labels`` are labels of
    the place that the catalog doesn't know: perhaps new spellings of a missing one.
    Only rows dated in the year of their file count; a null or zero value counts too.
    """
    year = F.year("date").cast("int")
    rows = panel.where((F.col("file_year") == year) & year.between(first_year, last_year)).select(
        "state", place_key(panel).alias("name_key"), year.alias("year"), "typology", (F.col("category") == "other").alias("other")
    ).distinct()
    labels = lambda kept: F.collect_set(F.when(kept, F.col("typology")))
    own = rows.groupBy("state", "name_key", "year").agg(labels(~F.col("other")).alias("own"), labels(F.col("other")).alias("others"))
    totals = own.where(F.col("name_key") == STATE_TOTAL_KEY).select("state", "year", F.col("own").alias("totals"))
    known = catalog.where(F.col("series") == MUNICIPAL).agg(F.sort_array(F.collect_set("typology")).alias("known"))
    grid = registry.select("state", "name_key").distinct().withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
    none = F.array().cast("array<string>")
    found = grid.join(own, ["state", "name_key", "year"], "left").join(totals, ["state", "year"], "left").join(F.broadcast(known))
    found = found.withColumns({c: F.coalesce(c, none) for c in ("own", "others", "totals")})
    return found.select(
        "state", "name_key", "year", F.array_intersect("known", "own").alias("reported"),
        F.array_except(F.array_intersect("known", "totals"), "own").alias("state_total_only"),
        F.array_except(F.array_except("known", "own"), "totals").alias("unreported"), F.sort_array("others").alias("other_labels"),
    )

"""Rollups of the panels.  Sums skip nulls and stay null when every value is null.

Every rollup is a hash aggregation with partial (map-side) aggregation, so a
place holding a large share of rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEX = ["female", "male", "unspecified"]


def _sums(df: DataFrame, with_sex: bool) -> list:
    aggs = [F.sum("value").cast("double").alias("value")]
    if with_sex:
        aggs += [F.sum(c).cast("bigint").alias(c) for c in _SEX]
    return aggs


def apply_granularity(panel: DataFrame, granularity: str, keys: list[str]) -> DataFrame:
    """``month`` returns the panel; ``year`` sums months into calendar years; other values are errors."""
    if granularity == "month":
        return panel
    if granularity != "year":
        raise ValueError(f"granularity must be 'month' or 'year', got {granularity!r}")
    with_sex = all(c in panel.columns for c in _SEX)
    # The folded name follows from the municipality, so it splits no group.
    keys = keys + ["name_key"] * ("name_key" in panel.columns)
    out = panel.groupBy(F.year("date").cast("int").alias("year"), *keys).agg(*_sums(panel, with_sex))
    return out


def rollup_yearly(panel: DataFrame) -> DataFrame:
    """Municipal months summed into calendar years (not file years) per place and indicator."""
    return apply_granularity(
        panel, "year", ["state", "municipality", "typology", "category", "measure"]
    )


def state_yearly(state_panel: DataFrame) -> DataFrame:
    """State-series months summed into calendar years."""
    return apply_granularity(state_panel, "year", ["state", "typology", "category", "measure"])


def monthly_series(panel: DataFrame) -> DataFrame:
    """National monthly totals per indicator, kept apart by measure, with the panel row count."""
    return panel.groupBy("date", "typology", "measure").agg(
        F.sum("value").cast("double").alias("value"), F.count(F.lit(1)).alias("rows")
    )


def totals_by_measure(panel: DataFrame) -> DataFrame:
    """Unit-safe totals per indicator and measure, with reported and unreported row counts."""
    return panel.groupBy("typology", "measure").agg(
        F.sum("value").cast("double").alias("value"),
        F.count("value").alias("reported_rows"),
        F.count_if(F.col("value").isNull()).alias("null_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def rollup_to_state_values(yearly: DataFrame) -> DataFrame:
    """Yearly municipal values summed to the state, state-total and null places included."""
    return yearly.groupBy("year", "state", "typology", "measure").agg(F.sum("value").cast("double").alias("value"))


def rollup_yearly_by_file(panel: DataFrame) -> DataFrame:
    """State totals per calendar year kept apart by the file year that published them.

    A file may carry rows dated in earlier years (late registrations); ``late``
    marks totals whose calendar year differs from their file year, so a user can
    see how much of a year arrived in later files before trusting a yearly sum.
    """
    keyed = panel.withColumn("year", F.year("date").cast("int"))
    out = keyed.groupBy("file_year", "year", "state", "typology", "measure").agg(
        F.sum("value").cast("double").alias("value"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.select(
        "file_year", "year", "state", "typology", "measure", "value", "rows",
        (F.col("year") != F.col("file_year")).alias("late"),
    )

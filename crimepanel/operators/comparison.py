"""Reports that read across series, breakdowns and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimepanel.functions.text import normalize_key
from crimepanel.operators.dimensions import broadcast_small
from crimepanel.operators.filters import dated_in_years
from crimepanel.operators.harmonize import MUNICIPAL, STATE
from crimepanel.vocabulary import STATE_FIRST_YEAR, STATE_LAST_YEAR

#: Breakdown columns of the municipal workbooks and what users call them.
DIMENSIONS = {"agent": "agente", "weapon": "arma", "age_band": "faixa_etaria"}


def compare_series_overlap(municipal_panel: DataFrame, state_panel: DataFrame, catalog: DataFrame) -> DataFrame:
    """Yearly state figures of both series for the indicators and years they share, with their gap and ratio.

    The series count differently and stay apart: a side that lacks a figure is null.
    """

    def indicators(series: str) -> DataFrame:
        return catalog.where(F.col("series") == series).withColumn("key", normalize_key("typology"))

    state_names = indicators(STATE).select("key", F.col("typology").alias("state_typology"))
    shared = broadcast_small(
        indicators(MUNICIPAL).join(state_names, "key").select("typology", "state_typology", F.col("measure").alias("municipal_measure"))
    )

    def side(panel: DataFrame, name: str, value: str) -> DataFrame:
        rows = panel.where(dated_in_years("date", list(range(STATE_FIRST_YEAR, STATE_LAST_YEAR + 1))))
        rows = rows.select(F.year("date").cast("int").alias("year"), "state", F.col("typology").alias(name), "value").join(shared, name)
        sums = {v: F.col("value") if v == value else F.lit(None).cast("double") for v in ("municipal_value", "state_value")}
        return rows.select("year", "state", "typology", "municipal_measure", *[c.alias(v) for v, c in sums.items()])

    stacked = side(municipal_panel, "typology", "municipal_value").unionByName(side(state_panel, "state_typology", "state_value"))
    both = stacked.groupBy("year", "state", "typology", "municipal_measure").agg(
        F.sum("municipal_value").alias("municipal_value"), F.sum("state_value").alias("state_value")
    )
    return both.withColumn("gap", F.col("municipal_value") - F.col("state_value")).withColumn(
        "ratio", F.when(F.col("state_value") != 0, F.col("municipal_value") / F.col("state_value"))
    )


def breakdown_profile(rows: DataFrame) -> DataFrame:
    """Yearly state figures by agent, weapon and age band, each label with its share.

    ``rows`` are harmonized workbook rows with the three breakdown cells.  They are
    summed by their cells first, so only distinct combinations are folded and tripled.
    """
    keys = ["year", "state", "typology", "measure"]
    combined = rows.groupBy(F.year("date").cast("int").alias("year"), *keys[1:], *DIMENSIONS.values()).agg(F.sum("value").alias("value"))
    labels = F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.nullif(normalize_key(cell), F.lit("")).alias("label"))
        for name, cell in DIMENSIONS.items()
    ])
    keys.append("dimension")
    summed = combined.select("*", F.inline(labels)).groupBy(*keys, "label").agg(F.sum("value").cast("double").alias("value"))
    whole = F.sum("value").over(Window.partitionBy(*keys))
    return summed.withColumn("share", F.when(whole != 0, F.col("value") / whole))


def reporting_completeness(panel: DataFrame) -> DataFrame:
    """Months that each state reported and left out, per indicator and year between its first and last report."""
    month = F.year("date") * 12 + F.month("date") - 1
    reported = panel.where(F.col("value").isNotNull()).groupBy("state", "typology").agg(F.collect_set(month).alias("months"))
    first, last = (F.floor(f("months") / 12).cast("int") for f in (F.array_min, F.array_max))
    years = reported.withColumn("year", F.explode(F.sequence(first, last)))
    missing = F.filter(F.sequence(F.lit(1), F.lit(12)), lambda m: ~F.array_contains("months", (F.col("year") * 12 + m - 1).cast("int")))
    return years.withColumn("missing_months", missing).select(
        "state", "typology", "year", (12 - F.size("missing_months")).cast("int").alias("months_reported"),
        "missing_months", (F.size("missing_months") == 0).alias("complete"),
    )

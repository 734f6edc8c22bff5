"""One monthly series for each place and indicator, with rolling years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimepanel.operators.enrich import add_municipal_rate, add_municipality_code

SERIES = ["state", "name_key", "municipality_code", "typology", "measure"]


def municipal_rolling_rates(panel: DataFrame, registry: DataFrame, population: DataFrame, federal_units: DataFrame) -> DataFrame:
    """Monthly values of every place with a code, and their sum and rate over twelve months.

    ``panel`` has ``name_key``; spellings and files of a place are added up.  Months
    without a row get none, but count as months of the window: ``months_reported`` tells
    how many of its twelve have a value.  The rate stands on the population of the
    month's year.
    """
    coded = add_municipality_code(panel, registry).where(F.col("municipality_code").isNotNull())
    monthly = coded.groupBy(*SERIES, "date").agg(F.sum("value").alias("value"))
    months = F.year("date") * 12 + F.month("date")
    year = Window.partitionBy(*SERIES).orderBy(months).rangeBetween(-11, 0)
    rolling = monthly.select(
        *SERIES, "date", F.col("value").alias("monthly"), F.sum("value").over(year).alias("value"),
        F.count("value").over(year).cast("int").alias("months_reported"),
    )
    return add_municipal_rate(rolling, population, federal_units).select(
        "state", "name_key", "municipality_code", "typology", "measure", "date", F.col("monthly").alias("value"),
        F.col("value").alias("value_12m"), "months_reported", F.col("rate_100k").alias("rate_12m"),
    )

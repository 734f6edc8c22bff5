"""What republished workbooks changed in the municipal panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimepanel.functions.text import normalize_key
from crimepanel.vocabulary import PANEL_KEYS, SEX_COLUMNS

#: Values this close are the same figure.
TOLERANCE = 0.001


def first_versions(versions: DataFrame) -> DataFrame:
    """The versions table as it stood when every file had been published once."""
    first = versions.groupBy("source_file").agg(F.min("published_at").alias("__first"))
    is_first = F.col("published_at") == F.col("__first")
    return versions.join(first, "source_file").withColumn("is_current", is_first).withColumn(
        "rejected", is_first & ((F.col("bad_state_rows") > 0) | (F.col("bad_date_rows") > 0))
    ).drop("__first")


def republished_years(versions: DataFrame) -> DataFrame:
    """File years that held a file published more than once; no other year can have changed."""
    again = versions.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return versions.join(again, "source_file", "left_semi").select(F.col("file_year").cast("int").alias("file_year")).distinct()


def panel_revisions(first: DataFrame, current: DataFrame) -> DataFrame:
    """One row per panel figure that was added, removed or revised between two panels.

    Municipalities match by folded name, so a new spelling is no change.  Both sides
    are stacked and grouped once, which needs no outer join and matches null places.
    """

    def side(panel: DataFrame, is_current: bool) -> DataFrame:
        return panel.withColumn("municipality", normalize_key("municipality")).select(*PANEL_KEYS, "value", F.lit(is_current).alias("now"))

    now = F.col("now")
    both = side(first, False).unionByName(side(current, True)).groupBy(*PANEL_KEYS).agg(
        F.sum(F.when(~now, F.col("value"))).alias("first_value"),
        F.sum(F.when(now, F.col("value"))).alias("current_value"),
        F.bool_or(~now).alias("was"),
        F.bool_or(now).alias("is"),
    )
    change = F.col("current_value") - F.col("first_value")
    one_null = F.col("first_value").isNull() != F.col("current_value").isNull()
    status = (
        F.when(~F.col("was"), "added").when(~F.col("is"), "removed").when(one_null | (F.abs(change) > TOLERANCE), "revised")
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *PANEL_KEYS, "status", "first_value", "current_value", change.alias("change")
    )


def figure_history(years: DataFrame, editions: DataFrame) -> DataFrame:
    """One row for each span of days in which a panel figure kept its value.

    ``years`` are panel rows with the ``build`` of their file year; ``editions`` tells from
    which day up to which a build was the current one.  Spans that meet become one while
    the figure stays the same.  File years that never changed are passed on as they are,
    so only republished ones are shuffled.
    """
    values = ["value", *SEX_COLUMNS]
    changed = editions.groupBy("file_year").count().where("count > 1")
    dated = years.join(F.broadcast(editions), ["file_year", "build"]).select(*PANEL_KEYS, *values, "valid_from", "valid_to")
    by_day = Window.partitionBy(*PANEL_KEYS).orderBy("valid_from")
    figure = F.struct((F.round(F.col("value") / TOLERANCE)).alias("value"), *SEX_COLUMNS)
    goes_on = (F.lag("valid_to").over(by_day) == F.col("valid_from")) & F.lag(figure).over(by_day).eqNullSafe(figure)
    spans = (
        dated.join(F.broadcast(changed), "file_year", "left_semi")
        .withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("span", F.sum("starts").over(by_day))
        .groupBy(*PANEL_KEYS, "span").agg(
            *(F.min_by(c, "valid_from").alias(c) for c in values),
            F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )
    return dated.join(F.broadcast(changed), "file_year", "left_anti").unionByName(spans.drop("span"))

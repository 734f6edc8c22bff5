"""Suggestions for names that the vocabulary doesn't know."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimepanel.functions.text import normalize_key
from crimepanel.operators.harmonize import MUNICIPAL
from crimepanel.vocabulary import STATE_TOTAL_KEY


def suggest_name_matches(panel: DataFrame, registry: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Municipalities without a code and unknown indicator labels, each with the closest known names.

    ``panel`` has ``name_key``.  Closeness is the least number of characters to
    insert, delete or replace.  A municipality is compared with those of its state.
    Known names are lists of places and labels, so each unknown name carries its list
    and is compared within its row.
    """
    places = panel.groupBy("state", "name_key").agg(F.count("*").alias("panel_rows")).where(
        (F.col("name_key") != "") & (F.col("name_key") != STATE_TOTAL_KEY)
    ).join(registry.select("state", "name_key"), ["state", "name_key"], "left_anti")
    states = registry.groupBy("state").agg(F.collect_set("name_key").alias("known"))
    places = places.join(F.broadcast(states), "state", "left").select(
        F.lit("municipality").alias("kind"), "state", F.col("name_key").alias("name"), "panel_rows", "known"
    )

    of_series = F.col("series") == MUNICIPAL
    labels = catalog.where(of_series).select("typology").union(aliases.where(of_series).select("alias"))
    known = labels.agg(F.collect_set(normalize_key("typology")).alias("known"))
    indicators = panel.where(F.col("category") == "other").groupBy("typology").agg(F.count("*").alias("rows")).groupBy(
        normalize_key("typology").alias("name")
    ).agg(F.sum("rows").alias("panel_rows")).where("name != ''").join(F.broadcast(known)).select(
        F.lit("indicator").alias("kind"), F.lit(None).cast("string").alias("state"), "name", "panel_rows", "known"
    )

    compared = F.transform("known", lambda other: F.struct(F.levenshtein("name", other).alias("distance"), other.alias("name")))
    return places.unionByName(indicators).withColumn("compared", F.coalesce(compared, F.array().cast("array<struct<distance:int,name:string>>"))).withColumn(
        "distance", F.array_min("compared")["distance"]
    ).select(
        "kind", "state", "name", "panel_rows", "distance",
        F.sort_array(F.transform(F.filter("compared", lambda c: c["distance"] == F.col("distance")), lambda c: c["name"])).alias("candidates"),
    )

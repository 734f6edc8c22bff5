"""Enrichment: rates per 100,000 inhabitants, municipality codes and boundaries.

All lookups are dimension joins on the (already rolled-up) panel: the stand-in
year table, the population of that year, the registry and the boundary
features.  Each is small next to the panel and broadcast after a size check;
boundary geometry, which can be long text, is bounded by bytes as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimepanel.functions.text import place_key
from crimepanel.operators.dimensions import broadcast_small, small_lookup
from crimepanel.sources.population import municipal_population, stand_in_table, state_population

PER_INHABITANTS = 100_000.0


def _year_of(df: DataFrame) -> Column:
    return F.col("year") if "year" in df.columns else F.year("date")


def rate(value: Column, population: Column) -> Column:
    """value / population × 100,000; null for a null value, a missing or a zero population."""
    return F.try_divide(value, population.cast("double")) * F.lit(PER_INHABITANTS)


def with_population_year(df: DataFrame, population: DataFrame, level: str) -> DataFrame:
    """Add ``population_year``, the stand-in population year of each row's year.

    A row whose year has no stand-in raises an error when evaluated: a rate
    cannot be given for it.
    """
    stand_ins = F.broadcast(stand_in_table(population, level).withColumnRenamed("year", "__py_year"))
    keyed = df.withColumn("__py_year", _year_of(df).cast("int"))
    j = keyed.join(stand_ins, "__py_year", "left").drop("__py_year")
    message = F.lit(f"no {level} population published within the stand-in window of a panel year")
    return j.withColumn("population_year", F.coalesce(F.col("population_year"), F.raise_error(message)).cast("int"))


def add_state_rate(df: DataFrame, population: DataFrame, federal_units: DataFrame) -> DataFrame:
    """Add ``population_year`` and ``rate_100k`` by year (or the year of ``date``) and state.

    Monthly rows use the annual population and are not annualized.
    """
    dated = with_population_year(df, population, "state")
    pops = broadcast_small(
        state_population(population, federal_units).select(
            F.col("year").alias("population_year"), F.col("state").alias("__pop_state"), F.col("population").alias("__population")
        )
    )
    j = dated.join(
        pops, (dated["population_year"] == pops["population_year"]) & (dated["state"] == pops["__pop_state"]), "left"
    ).drop(pops["population_year"])
    return j.withColumn("rate_100k", rate(F.col("value"), F.col("__population"))).drop("__pop_state", "__population")


def add_municipal_rate(df: DataFrame, population: DataFrame, federal_units: DataFrame, keep_population: bool = False) -> DataFrame:
    """Add ``population_year`` and ``rate_100k`` by year, folded municipality and state.

    State-total rows and null municipalities find no population and get a null rate.
    """
    dated = with_population_year(df, population, "municipality")
    pops = small_lookup(
        municipal_population(population, federal_units).select(
            F.col("year").alias("__pop_year"), F.col("name_key").alias("__pop_key"),
            F.col("state").alias("__pop_state"), F.col("population").alias("__population"),
        ), "municipal_population",
    )
    keyed = dated.withColumn("__name_key", place_key(dated))
    j = keyed.join(
        pops,
        (keyed["population_year"] == pops["__pop_year"]) & (keyed["__name_key"] == pops["__pop_key"])
        & (keyed["state"] == pops["__pop_state"]),
        "left",
    )
    out = j.withColumn("rate_100k", rate(F.col("value"), F.col("__population")))
    drop = ["__pop_year", "__pop_key", "__pop_state", "__name_key"]
    if keep_population:
        out = out.withColumnRenamed("__population", "population")
    else:
        drop.append("__population")
    return out.drop(*drop)


def add_municipality_code(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``municipality_code`` from the registry by folded municipality and state; null when none."""
    reg = broadcast_small(
        registry.select(
            F.col("name_key").alias("__reg_key"), F.col("state").alias("__reg_state"),
            F.col("code").cast("bigint").alias("municipality_code"),
        )
    )
    keyed = df.withColumn("__name_key", place_key(df))
    j = keyed.join(reg, (keyed["__name_key"] == reg["__reg_key"]) & (keyed["state"] == reg["__reg_state"]), "left")
    return j.drop("__name_key", "__reg_key", "__reg_state")


def _unique_areas(boundaries: DataFrame, level: str) -> DataFrame:
    """One geometry per area code, the first in text order, so that no panel row is doubled."""
    return boundaries.where(F.col("level") == level).groupBy("codarea").agg(F.min("geometry").alias("geometry"))


def attach_municipal_geometry(df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add ``geometry`` by ``municipality_code`` (as seven-digit text); a null code never matches."""
    mesh = _unique_areas(boundaries, "municipality").withColumnRenamed("codarea", "__codarea")
    mesh = broadcast_small(mesh)
    keyed = df.withColumn("__code7", F.lpad(F.col("municipality_code").cast("string"), 7, "0"))
    return keyed.join(mesh, keyed["__code7"] == mesh["__codarea"], "left").drop("__code7", "__codarea")


def attach_state_geometry(df: DataFrame, boundaries: DataFrame, federal_units: DataFrame) -> DataFrame:
    """Add ``geometry`` of the state boundary whose area code is the unit's two-digit code."""
    units = federal_units.select(
        F.col("abbreviation").alias("__unit"), F.lpad(F.col("uf_code").cast("string"), 2, "0").alias("__uf2")
    )
    mesh = _unique_areas(boundaries, "state").withColumnRenamed("codarea", "__uf2")
    state_mesh = broadcast_small(units.join(mesh, "__uf2").select("__unit", "geometry"))
    return df.join(state_mesh, df["state"] == state_mesh["__unit"], "left").drop("__unit")

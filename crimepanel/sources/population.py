"""Population responses: places, yearly populations, stand-in years and the registry.

Each response body is one JSON array of flat objects.  ``from_json`` parses it
inside the JVM and ``inline`` turns it into rows, one task per response; the
derived tables are small (places × years) and are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimepanel.functions.cleaning import split_place_name
from crimepanel.functions.text import normalize_key
from crimepanel.operators.dimensions import broadcast_small, small_lookup
from crimepanel.operators.harmonize import resolve_states
from crimepanel.sources.landing import valid_population_paths
from crimepanel.vocabulary import POPULATION_YEAR_OFFSETS

LEVELS = ["state", "municipality"]
_OBJECT_FIELDS = "D1C STRING, D1N STRING, V STRING, D3C STRING"


def response_objects(sidra_files: DataFrame, landed_files: DataFrame) -> DataFrame:
    """``(path, level, D1C, D1N, V, D3C)``: every object of every valid response."""
    valid = broadcast_small(valid_population_paths(landed_files, sidra_files))
    bodies = sidra_files.join(valid, "path", "left_semi")
    # Responses are few and large: spread them so each is parsed by its own task.
    bodies = bodies.repartition(sidra_files.sparkSession.sparkContext.defaultParallelism, "path")
    parsed = bodies.select(
        "path", "level", F.from_json("body", f"ARRAY<STRUCT<{_OBJECT_FIELDS}>>").alias("objs")
    )
    return parsed.select("path", "level", F.inline(F.coalesce("objs", F.array().cast(f"ARRAY<STRUCT<{_OBJECT_FIELDS}>>"))))


def load_population(sidra_files: DataFrame, landed_files: DataFrame) -> DataFrame:
    """``(level, year, code, label, population)`` from every valid response.

    Objects need D1C, D1N, V and D3C, with V made only of decimal digits; this
    drops the header object and suppressed values (``...``, ``-``, ``X``).
    """
    objs = response_objects(sidra_files, landed_files)
    keep = (
        F.col("D1C").isNotNull() & F.col("D1N").isNotNull() & F.col("D3C").isNotNull()
        & F.col("V").isNotNull() & F.col("V").rlike("^[0-9]+$")
    )
    return objs.where(keep).select(
        "level",
        F.col("D3C").try_cast("int").alias("year"),
        F.col("D1C").alias("code"),
        F.col("D1N").alias("label"),
        F.col("V").try_cast("bigint").alias("population"),
    )


def _unit_codes(federal_units: DataFrame) -> DataFrame:
    return federal_units.select(
        F.lpad(F.col("uf_code").cast("string"), 2, "0").alias("__uf2"), F.col("abbreviation").alias("state")
    )


def place_of_code(df: DataFrame, code_col: str, federal_units: DataFrame) -> DataFrame:
    """Add ``state``: the unit whose two-digit code starts the place code; null if none."""
    units = broadcast_small(_unit_codes(federal_units))
    keyed = df.withColumn("__uf2", F.substring(F.col(code_col), 1, 2))
    return keyed.join(units, "__uf2", "left").drop("__uf2")


def split_place_label(sidra_files: DataFrame, landed_files: DataFrame, federal_units: DataFrame) -> DataFrame:
    """``(code, label, name, state)`` for every municipal place label of valid responses.

    The name drops one trailing ``(XX)``, ``- XX`` or ``– XX`` suffix; the state
    comes from the code's first two digits, never from the suffix.
    """
    objs = response_objects(sidra_files, landed_files)
    places = objs.where((F.col("level") == "municipality") & F.col("D1C").rlike("^[0-9]{7}$"))
    distinct = places.select(F.col("D1C").alias("code"), F.col("D1N").alias("label")).distinct()
    named = distinct.withColumn("name", split_place_name("label"))
    return place_of_code(named, "code", federal_units).select("code", "label", "name", "state")


def municipal_places(population: DataFrame, federal_units: DataFrame) -> DataFrame:
    """Municipality rows with a seven-digit code, with bare name, name key and state from the code."""
    rows = population.where((F.col("level") == "municipality") & F.col("code").rlike("^[0-9]{7}$"))
    named = rows.withColumn("name", split_place_name("label"))
    placed = place_of_code(named, "code", federal_units).where(F.col("state").isNotNull())
    return placed.withColumn("name_key", normalize_key("name")).withColumn("code_num", F.col("code").try_cast("bigint"))


def municipal_population(population: DataFrame, federal_units: DataFrame) -> DataFrame:
    """``(year, name_key, state, code, population)``: one row per place and year, highest code winning."""
    places = municipal_places(population, federal_units)
    best = places.groupBy("year", "name_key", "state").agg(
        F.max_by(F.struct("code_num", "population"), "code_num").alias("best")
    )
    return best.select(
        "year", "name_key", "state",
        F.col("best.code_num").alias("code"), F.col("best.population").alias("population"),
    )


def state_population(population: DataFrame, federal_units: DataFrame) -> DataFrame:
    """``(year, state, population)`` from state-level rows whose label names a unit."""
    rows = population.where(F.col("level") == "state")
    resolved = resolve_states(rows, "label", federal_units).where(F.col("state").isNotNull())
    return resolved.groupBy("year", "state").agg(F.min_by("population", "code").alias("population"))


def stand_in_table(population: DataFrame, level: str) -> DataFrame:
    """``(year, population_year)`` for every year that has a stand-in at one level.

    The stand-in of year y is the first of y, y-1, y+1, y-2 with rows of that
    level.  Only years from one before the first published year to two after the
    last can have one, so the table is built from the published years alone and
    never needs a pass over the data being rated.
    """
    published = population.where(F.col("level") == level).select(F.col("year").alias("candidate")).distinct()
    bounds = published.agg(F.min("candidate").alias("lo"), F.max("candidate").alias("hi"))
    years = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo") - 1, F.col("hi") + 2)).alias("year")
    )
    candidates = years.select("year", F.inline(_offset_structs())).withColumn(
        "candidate", F.col("year") + F.col("offset")
    )
    hits = candidates.join(F.broadcast(published), "candidate", "left_semi")
    return hits.groupBy("year").agg(F.min_by("candidate", "rank").cast("int").alias("population_year"))


def _offset_structs() -> F.Column:
    return F.array(*[F.struct(F.lit(r).alias("rank"), F.lit(o).alias("offset"))
                     for r, o in enumerate(POPULATION_YEAR_OFFSETS)])


def population_for_years(spark: SparkSession, population: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """``(level, year, population_year, substituted)`` for both levels and every year in range.

    A whole year's table is chosen, never a year per place.  Null population_year
    when none of y, y-1, y+1, y-2 is published.
    """
    parts = []
    for level in LEVELS:
        grid = spark.range(first_year, last_year + 1).select(F.lit(level).alias("level"), F.col("id").cast("int").alias("year"))
        parts.append(grid.join(F.broadcast(stand_in_table(population, level)), "year", "left"))
    out = parts[0].unionByName(parts[1])
    return out.select(
        "level", "year", "population_year",
        F.coalesce(F.col("population_year") != F.col("year"), F.lit(False)).alias("substituted"),
    )


def registry_year(population: DataFrame) -> DataFrame:
    """One row: the latest year with municipality rows."""
    return population.where(F.col("level") == "municipality").agg(F.max("year").alias("registry_year"))


def build_municipality_registry(population: DataFrame, federal_units: DataFrame) -> DataFrame:
    """``(name_key, state, code, name)`` from the latest municipal population table.

    One row per folded name and state; the numerically highest code wins and
    ``name`` is that code's bare name.
    """
    places = municipal_places(population, federal_units)
    latest = places.join(F.broadcast(registry_year(population)), F.col("year") == F.col("registry_year"), "left_semi")
    best = latest.groupBy("name_key", "state").agg(
        F.max_by(F.struct("code_num", "name"), "code_num").alias("best")
    )
    return best.select("name_key", "state", F.col("best.code_num").alias("code"), F.col("best.name").alias("name"))


def municipal_population_by_year(
    spark: SparkSession, population: DataFrame, federal_units: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """``(name_key, state, year, population_year, code, population)`` for each registry place and year."""
    registry = build_municipality_registry(population, federal_units).select("name_key", "state")
    years = population_for_years(spark, population, first_year, last_year).where(F.col("level") == "municipality")
    grid = registry.withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
    grid = grid.join(F.broadcast(years.select("year", "population_year")), "year", "left")
    pops = small_lookup(municipal_population(population, federal_units), "municipal_population").withColumnRenamed("year", "population_year")
    j = grid.join(pops, ["population_year", "name_key", "state"], "left")
    return j.select(
        "name_key", "state", F.col("year").cast("int").alias("year"), F.col("population_year").cast("int").alias("population_year"),
        F.col("code").cast("bigint").alias("code"), F.col("population").cast("bigint").alias("population"),
    )


def state_population_by_year(
    spark: SparkSession, population: DataFrame, federal_units: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """``(state, year, population_year, population)`` for every federal unit and year in range.

    The state counterpart of :func:`municipal_population_by_year`: the stand-in
    year is chosen as for rates, and population is null when no state row of
    that year names the unit.
    """
    years = population_for_years(spark, population, first_year, last_year).where(F.col("level") == "state")
    grid = federal_units.select(F.col("abbreviation").alias("state")).distinct().withColumn(
        "year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
    )
    grid = grid.join(F.broadcast(years.select("year", "population_year")), "year", "left")
    pops = broadcast_small(state_population(population, federal_units)).withColumnRenamed("year", "population_year")
    j = grid.join(pops, ["population_year", "state"], "left")
    return j.select(
        "state", F.col("year").cast("int").alias("year"), F.col("population_year").cast("int").alias("population_year"),
        F.col("population").cast("bigint").alias("population"),
    )

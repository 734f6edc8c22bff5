"""User queries over the stored panels, with tolerant arguments.

``query_municipal`` filters the municipal panel, optionally rolls it up to
years, and adds rates, codes and boundaries; ``query_state`` (in
``crimepanel.plans.state``) does the same for the closed state series.
Enrichment always runs after the rollup, so the joins see the smallest table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimepanel.operators import enrich, filters
from crimepanel.operators.rollups import apply_granularity
from crimepanel.vocabulary import MUNICIPAL_FIRST_YEAR, MUNICIPAL_LAST_YEAR

MONTHLY_COLUMNS = ["date", "state", "municipality", "typology", "category", "measure",
                   "value", "female", "male", "unspecified"]
YEARLY_COLUMNS = ["year"] + MONTHLY_COLUMNS[1:]
MONTHLY_ORDER = ["state", "municipality", "typology", "date"]
YEARLY_ORDER = ["state", "municipality", "typology", "category", "measure", "year"]


def query_municipal(
    panel: DataFrame,
    federal_units: DataFrame,
    catalog: DataFrame,
    aliases: DataFrame,
    *,
    state=None,
    municipality=None,
    year=None,
    typology=None,
    category=None,
    granularity: str = "month",
    relative: bool = False,
    geometry: bool = False,
    population: DataFrame | None = None,
    registry: DataFrame | None = None,
    boundaries: DataFrame | None = None,
    first_year: int = MUNICIPAL_FIRST_YEAR,
    last_year: int = MUNICIPAL_LAST_YEAR,
    population_year: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """Filter, roll up and enrich the municipal panel.

    ``year`` selects files and then rows, so a row dated in another year than
    its file is dropped unless both years are asked for.  Municipalities are
    names (folded match) or seven-digit codes (resolved through ``registry``).
    ``population_year`` also shows which year's population a rate stands on.
    """
    if granularity not in ("month", "year"):
        raise ValueError(f"granularity must be 'month' or 'year', got {granularity!r}")
    out = panel
    if year is not None:
        out = filters.filter_years(out, year, first_year, last_year)
    if state is not None:
        out = filters.filter_states(out, state, federal_units)
    if typology is not None:
        out = filters.filter_typologies(out, typology, catalog, aliases)
    if category is not None:
        out = filters.filter_categories(out, category)
    if municipality is not None:
        names, codes = filters._split_municipality_arguments(municipality)
        if codes:
            if registry is None:
                raise ValueError("municipality codes need the registry")
            out = filters.filter_municipality_codes(out, codes, registry)
        else:
            out = filters.filter_municipality_names(out, names)
    if granularity == "year":
        out = apply_granularity(out, "year", ["state", "municipality", "typology", "category", "measure"])
        columns = list(YEARLY_COLUMNS)
    else:
        columns = list(MONTHLY_COLUMNS)
    out = out.select(*columns, *(c for c in ("name_key",) if c in out.columns))
    if relative:
        if population is None:
            raise ValueError("rates need the population table")
        out = enrich.add_municipal_rate(out, population, federal_units)
        columns += ["population_year", "rate_100k"] if population_year else ["rate_100k"]
    if geometry:
        if registry is None or boundaries is None:
            raise ValueError("geometry needs the registry and the boundaries")
        out = enrich.attach_municipal_geometry(enrich.add_municipality_code(out, registry), boundaries)
        columns += ["municipality_code", "geometry"]
    out = out.select(*columns)
    return out.orderBy(*(YEARLY_ORDER if granularity == "year" else MONTHLY_ORDER)) if ordered else out


def rank_by_rate(rated_yearly: DataFrame) -> DataFrame:
    """Places ranked by rate within each year: highest first, null rates last, ties by name.

    Every row is kept; the window is per year, which holds one row per place.
    """
    w = Window.partitionBy("year").orderBy(
        F.col("rate_100k").desc_nulls_last(), F.col("municipality").asc_nulls_last()
    )
    return rated_yearly.select(
        "year", "municipality", "value", "rate_100k", F.row_number().over(w).cast("int").alias("rank")
    )

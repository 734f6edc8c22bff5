"""The closed state series: one workbook, state × month × indicator.

Repeated source rows stay repeated; nothing is summed.  The build is strict: a
row with an unmapped state, indicator or month, or an unreadable year, fails
the job before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimepanel.functions.cleaning import clean_counts, month_from_name
from crimepanel.operators import enrich
from crimepanel.operators.filters import dated_in_years, resolve_state_arguments, resolve_typology_arguments, resolve_years
from crimepanel.operators.harmonize import STATE, harmonize_classic, resolve_states
from crimepanel.operators.rollups import apply_granularity
from crimepanel.vocabulary import STATE_FIRST_YEAR, STATE_LAST_YEAR

STATE_PANEL_COLUMNS = ["date", "state", "typology", "category", "measure", "value"]


class StatePanelError(ValueError):
    """The state workbook holds rows that cannot be harmonized."""


def state_panel(classic_raw: DataFrame, federal_units: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """One panel row per workbook row (lazy); unmappable parts are null."""
    rows = resolve_states(classic_raw, "uf", federal_units)
    rows = harmonize_classic(rows, catalog, aliases)
    return rows.select(
        month_from_name("ano", "mes").alias("date"),
        "state", "typology", "category", "measure",
        clean_counts("ocorrencias").cast("double").alias("value"),
    )


def state_panel_problems(panel: DataFrame) -> DataFrame:
    """Rows of a lazily built state panel that a strict build rejects."""
    return panel.where(F.col("state").isNull() | F.col("typology").isNull() | F.col("date").isNull())


def checked_state_panel(classic_raw: DataFrame, federal_units: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """The state panel, once every workbook row is known to be readable; else :class:`StatePanelError`."""
    panel = state_panel(classic_raw, federal_units, catalog, aliases)
    if not state_panel_problems(panel).isEmpty():
        raise StatePanelError("the state workbook has rows with an unmapped state, indicator, month or year")
    return panel


def rejected_state_rows(classic_raw: DataFrame, federal_units: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Workbook rows a strict build rejects, as stored, with which part cannot be read.

    Explains a failed state panel build without a pass per fault: one narrow
    scan resolves every part and keeps only the failing rows.
    """
    rows = harmonize_classic(resolve_states(classic_raw, "uf", federal_units), catalog, aliases)
    dated = rows.withColumn("date", month_from_name("ano", "mes"))
    bad = dated.where(F.col("state").isNull() | F.col("typology").isNull() | F.col("date").isNull())
    return bad.select(
        *classic_raw.columns,
        F.col("state").isNull().alias("unmapped_state"),
        F.col("typology").isNull().alias("unmapped_indicator"),
        F.col("date").isNull().alias("unreadable_date"),
    )


def build_state_panel(
    spark: SparkSession,
    classic_raw: DataFrame,
    federal_units: DataFrame,
    catalog: DataFrame,
    aliases: DataFrame,
    store_dir: str,
) -> DataFrame:
    """Check every row, then write the state panel as Parquet and return it as stored."""
    panel = checked_state_panel(classic_raw, federal_units, catalog, aliases)
    panel.write.mode("overwrite").parquet(f"{store_dir}/state_panel")
    return spark.read.parquet(f"{store_dir}/state_panel").select(*STATE_PANEL_COLUMNS)


def query_state(
    panel: DataFrame,
    federal_units: DataFrame,
    catalog: DataFrame,
    aliases: DataFrame,
    state=None,
    typology=None,
    year=None,
    granularity: str = "month",
    relative: bool = False,
    geometry: bool = False,
    population: DataFrame | None = None,
    boundaries: DataFrame | None = None,
) -> DataFrame:
    """Filter the state panel as a user asks; no year means the whole 2015–2022 coverage.

    ``relative`` adds rates per 100,000 with the population year they stand on,
    ``geometry`` the state's boundary.
    """
    out = panel
    years = resolve_years(year, STATE_FIRST_YEAR, STATE_LAST_YEAR) if year is not None else list(
        range(STATE_FIRST_YEAR, STATE_LAST_YEAR + 1)
    )
    out = out.where(dated_in_years("date", years))
    if state is not None:
        out = out.where(F.col("state").isin(resolve_state_arguments(state, federal_units)))
    if typology is not None:
        out = out.where(F.col("typology").isin(resolve_typology_arguments(typology, catalog, aliases, STATE)))
    out = apply_granularity(out, granularity, ["state", "typology", "category", "measure"])
    time = "year" if granularity == "year" else "date"
    columns = [time, "state", "typology", "category", "measure", "value"]
    if relative:
        if population is None:
            raise ValueError("rates need the population table")
        out = enrich.add_state_rate(out, population, federal_units)
        columns += ["population_year", "rate_100k"]
    if geometry:
        if boundaries is None:
            raise ValueError("geometry needs the boundaries")
        out = enrich.attach_state_geometry(out, boundaries, federal_units)
        columns.append("geometry")
    return out.select(*columns).orderBy("state", "typology", time)

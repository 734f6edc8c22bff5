"""Ready-to-run jobs over a folder of landed tables.

Each job takes a Spark session and the folder holding the landed Parquet tables
and returns a lazy DataFrame (jobs that store results write them first, under
the session's shared checkpoint folder, and return what was stored).  These are
the entry points a scheduler or a notebook calls; the operators they compose
live in ``crimepanel.operators``, ``crimepanel.sources`` and ``crimepanel.plans``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimepanel.functions.cleaning import clean_counts as clean_counts_col
from crimepanel.functions.cleaning import clean_weights as clean_weights_col
from crimepanel.functions.cleaning import month_from_name, row_value
from crimepanel.functions.cleaning import reference_month as reference_month_col
from crimepanel.functions.text import normalize_key as normalize_key_col
from crimepanel.functions.layout import stack_files
from crimepanel.operators import audit, comparison, enrich, filters, name_matches, quality, rollups, series
from crimepanel.operators import harmonize as H
from crimepanel.operators.cell_dictionary import build_cell_dictionary, with_label
from crimepanel.plans import municipal as M
from crimepanel.plans import state as S
from crimepanel.plans.export import export_panel_csv as export_csv
from crimepanel.plans.export import publish_yearly_tables as publish_tables
from crimepanel.plans.queries import query_municipal, rank_by_rate as rank_rows
from crimepanel.plans.requests import answer_requests
from crimepanel.plans.revisions import first_versions, panel_revisions, republished_years
from crimepanel.plans.sheets import build_panel_from_sheets as build_from_sheets
from crimepanel.plans.sheets import refused_sheet_layouts as refused_layouts
from crimepanel.plans.store import PanelStore, build_municipal_panel as build_panel, files_state
from crimepanel.session import lasting_dir, scratch_table_dir, stored_table
from crimepanel.sources import boundaries as B
from crimepanel.sources import landing as LD
from crimepanel.sources import population as P
from crimepanel.sources.tables import Landed
from crimepanel.vocabulary import MUNICIPAL_FIRST_YEAR

# Tables that a municipal panel is made from.
PANEL_TABLES = ["vde_raw", "federal_units", "indicator_catalog", "indicator_aliases"]
# Years for which population stand-ins and per-year populations are reported.
REPORT_FIRST_YEAR, REPORT_LAST_YEAR = 2014, 2024


class Context:
    """Lazily built shared pieces of one job: tables, file versions, panels, dimensions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.t = Landed(spark, folder)
        self._versions = None
        self._store = None
        self._cells = None
        self._population = None
        self._registry = None

    @property
    def cells(self) -> DataFrame:
        if self._cells is None:
            fu, cat, al = self.vocab()
            self._cells = build_cell_dictionary(self.t.vde_raw, fu, cat, al)
        return self._cells

    @property
    def versions(self) -> DataFrame:
        """Every publication of a workbook file, as the panel's store knows them."""
        if self._versions is None:
            self._versions = stored_table(self.store().publications(), "versions")
        return self._versions

    def store(self, dated: bool = False) -> PanelStore:
        """The lasting panel store of these tables, brought up to date first; sessions share it."""
        if self._store is None or dated:
            place = hashlib.sha256(self.t.path("vde_raw").encode()).hexdigest()[:16]
            self._store = PanelStore(self.spark, lasting_dir(self.spark, f"panels/{place}"))
            state = files_state(self.spark, [self.t.path(name) for name in PANEL_TABLES])
            self._store.refresh(self.t.vde_raw, *self.vocab(), tables=state, dated=dated)
        return self._store

    def vocab(self):
        return self.t.federal_units, self.t.indicator_catalog, self.t.indicator_aliases

    def current_rows(self) -> DataFrame:
        return M.current_workbook_rows(self.t.vde_raw, self.t.federal_units, self.versions)

    def panel(self, keys: bool = False) -> DataFrame:
        """The stored municipal panel; ``keys`` adds the folded municipality, by which places are looked up."""
        return self.store().panel(keys=keys)

    def yearly(self, keys: bool = False) -> DataFrame:
        return rollups.rollup_yearly(self.panel(keys))

    def state_panel(self) -> DataFrame:
        fu, cat, al = self.vocab()
        return S.checked_state_panel(self.t.classic_raw, fu, cat, al)

    def population(self) -> DataFrame:
        """Parsed population, stored once: it feeds several lookups of one job."""
        if self._population is None:
            self._population = stored_table(P.load_population(self.t.sidra_files, self.t.landed_files), "population")
        return self._population

    def registry(self) -> DataFrame:
        if self._registry is None:
            self._registry = stored_table(P.build_municipality_registry(self.population(), self.t.federal_units), "registry")
        return self._registry

    def boundaries(self) -> DataFrame:
        return B.load_boundaries(self.t.mesh_features)

    def harmonized_current(self) -> DataFrame:
        fu, cat, al = self.vocab()
        return M.harmonized_rows(self.current_rows(), fu, cat, al, self.cells)

    def state_yearly(self) -> DataFrame:
        return rollups.state_yearly(self.state_panel())


def _distinct_cells(df: DataFrame, columns: list[str], name: str = "raw") -> DataFrame:
    cells = None
    for c in columns:
        part = df.select(F.col(c).alias(name)).where(F.col(name).isNotNull())
        cells = part if cells is None else cells.unionByName(part)
    return cells.distinct()


# Column-level jobs: every distinct cell of the workbooks and what it reads as.

def normalize_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct indicator label and municipality name with its match key."""
    cells = _distinct_cells(Landed(spark, folder).vde_raw, ["evento", "municipio"])
    return cells.select("raw", normalize_key_col("raw").alias("key"))


def clean_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct count cell with the whole number it reads as."""
    cells = _distinct_cells(Landed(spark, folder).vde_raw, ["feminino", "masculino", "nao_informado", "total", "total_vitima"])
    return cells.select("raw", clean_counts_col("raw").alias("count"))


def clean_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct kilogram cell with the decimal number it reads as."""
    cells = _distinct_cells(Landed(spark, folder).vde_raw, ["total_peso"])
    return cells.select("raw", clean_weights_col("raw").alias("kg"))


def reference_month(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct reference-date cell with its month and whether it is readable."""
    cells = _distinct_cells(Landed(spark, folder).vde_raw, ["data_referencia"])
    month = reference_month_col("raw")
    return cells.select("raw", month.alias("month"), month.isNotNull().alias("readable"))


def resolve_states(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct state cell of both workbooks with its abbreviation."""
    t = Landed(spark, folder)
    cells = _distinct_cells(t.vde_raw, ["uf"]).unionByName(_distinct_cells(t.classic_raw, ["uf"])).distinct()
    return H.resolve_states(cells, "raw", t.federal_units).select("raw", "state")


def harmonize_typologies(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct (file year, label) of the municipal workbooks with its canonical indicator."""
    t = Landed(spark, folder)
    pairs = t.vde_raw.where(F.col("evento").isNotNull()).select("file_year", "evento").distinct()
    out = H.harmonize_typologies(pairs, t.indicator_catalog, t.indicator_aliases)
    return out.select(F.col("file_year").cast("int").alias("file_year"), F.col("evento").alias("raw"),
                      "typology", "category", "measure", "known")


def harmonize_classic(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct label of the state workbook with its state indicator."""
    t = Landed(spark, folder)
    labels = _distinct_cells(t.classic_raw, ["tipo_crime"]).withColumnRenamed("raw", "tipo_crime")
    out = H.harmonize_classic(labels, t.indicator_catalog, t.indicator_aliases)
    return out.select(F.col("tipo_crime").alias("raw"), "typology", "category", "measure")


def date_from_month_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct (year, month name) of the state workbook with the first day of that month."""
    pairs = Landed(spark, folder).classic_raw.select("ano", "mes").distinct()
    return pairs.select("ano", "mes", month_from_name("ano", "mes").alias("month"))


def select_value(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct combination of measure and value cells with the value the panel build picks."""
    ctx = Context(spark, folder)
    labelled = with_label(ctx.current_rows(), ctx.cells)
    measure = F.coalesce(F.col("measure"), M.inferred_measure())
    cells = ["total_vitima", "total", "total_peso", "feminino", "masculino", "nao_informado"]
    combos = labelled.select(measure.alias("measure"), *cells).distinct()
    value = row_value(*[F.col(c) for c in ["measure"] + cells])
    return combos.select("measure", *cells, value.alias("value"))


def conform_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of both workbook series with folded headers, stacked by column name."""
    t = Landed(spark, folder)
    return stack_files([t.vde_raw.withColumn("series", F.lit(H.MUNICIPAL)), t.classic_raw.withColumn("series", F.lit(H.STATE))])


# Population, registry and boundaries.

def split_place_label(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return P.split_place_label(t.sidra_files, t.landed_files, t.federal_units)


def load_population(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return P.load_population(t.sidra_files, t.landed_files)


def population_for_years(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return P.population_for_years(spark, ctx.population(), REPORT_FIRST_YEAR, REPORT_LAST_YEAR)


def build_municipality_registry(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).registry()


def municipal_population_by_year(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return P.municipal_population_by_year(spark, ctx.population(), ctx.t.federal_units, REPORT_FIRST_YEAR, REPORT_LAST_YEAR)


def state_population_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every federal unit's population for each year from 2014 to 2024, with the stand-in year used."""
    ctx = Context(spark, folder)
    return P.state_population_by_year(spark, ctx.population(), ctx.t.federal_units, REPORT_FIRST_YEAR, REPORT_LAST_YEAR)


def load_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).boundaries()


def boundary_files_without_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Landed boundary files left out of every map because features lack their area code."""
    return B.boundary_files_lacking_codarea(Landed(spark, folder).mesh_features).select(
        "source_file", "features", F.col("features_without_codarea").alias("features_without_code")
    )


def validate_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return LD.validate_landed_files(t.landed_files, t.sidra_files)


def inventory_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return LD.inventory_landed_files(Landed(spark, folder).landed_files)


def list_typologies(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return H.list_typologies(t.indicator_catalog, t.indicator_aliases)


# The municipal panel and its maintenance.

def current_workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).current_rows()


def rejected_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return M.rejected_workbook_files(Context(spark, folder).versions)


def build_municipal_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the municipal panel; return it as stored."""
    t = Landed(spark, folder)
    store = scratch_table_dir(spark, "municipal_panel")
    return build_panel(spark, t.vde_raw, t.federal_units, t.indicator_catalog, t.indicator_aliases, store)


def panel_manifest(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return M.panel_manifest(ctx.versions, ctx.panel())


def sort_panel(spark: SparkSession, folder: str) -> DataFrame:
    return M.sort_panel(Context(spark, folder).panel())


def export_panel_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the municipal panel as headed CSV and return the files read back."""
    out = scratch_table_dir(spark, "panel_csv")
    return export_csv(spark, Context(spark, folder).panel(), out)


def publish_yearly_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly municipal figures with rates as one CSV file per state, ready for a spreadsheet."""
    return publish_tables(spark, add_municipal_rate(spark, folder), scratch_table_dir(spark, "yearly_tables"))


def keep_panel_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly state totals as they stood on each day with a publication, from panels that are kept."""
    return Context(spark, folder).store(dated=True).version_totals()


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every panel figure with the days from and to which it stood, to cite it and to see when it was corrected."""
    return Context(spark, folder).store(dated=True).history()


def publication_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Panel figures that republished workbooks added, removed or revised since their first publication."""
    ctx = Context(spark, folder)
    years = F.broadcast(republished_years(ctx.versions))
    rows = ctx.t.vde_raw.join(years, "file_year", "left_semi")
    first = M.municipal_panel(rows, *ctx.vocab(), first_versions(ctx.versions), ctx.cells)
    return panel_revisions(first, ctx.panel().join(years, "file_year", "left_semi"))


def build_panel_from_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the panels of newly landed sheets whose headers drift; return the municipal one."""
    ctx = Context(spark, folder)
    store = scratch_table_dir(spark, "sheets")
    return build_from_sheets(spark, ctx.t.table("sheet_layouts"), ctx.t.table("sheet_rows"), *ctx.vocab(), store)


def refused_sheet_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed sheets whose headers can't be used, why, and how many rows that holds back."""
    t = Landed(spark, folder)
    return refused_layouts(t.table("sheet_layouts"), t.table("sheet_rows"))


def build_state_panel(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    store = scratch_table_dir(spark, "state_panel")
    return S.build_state_panel(spark, t.classic_raw, t.federal_units, t.indicator_catalog, t.indicator_aliases, store)


def state_panel_problems(spark: SparkSession, folder: str) -> DataFrame:
    """State workbook rows a strict state panel build rejects, with the part that fails."""
    t = Landed(spark, folder)
    return S.rejected_state_rows(t.classic_raw, t.federal_units, t.indicator_catalog, t.indicator_aliases)


# Rollups and enrichment.

def rollup_yearly(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).yearly()


def rollup_yearly_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """State totals per calendar year kept apart by publishing file year, late rows marked."""
    return rollups.rollup_yearly_by_file(Context(spark, folder).panel())


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.monthly_series(Context(spark, folder).panel())


def totals_by_measure(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.totals_by_measure(Context(spark, folder).panel())


def add_municipal_rate(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    out = enrich.add_municipal_rate(ctx.yearly(keys=True), ctx.population(), ctx.t.federal_units)
    return out.select("year", "state", "municipality", "typology", "category", "measure", "value",
                      "population_year", "rate_100k")


def add_municipality_code(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return enrich.add_municipality_code(ctx.panel(keys=True), ctx.registry()).drop("name_key")


def attach_municipal_geometry(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    coded = enrich.add_municipality_code(ctx.yearly(keys=True), ctx.registry())
    out = enrich.attach_municipal_geometry(coded, ctx.boundaries())
    return out.select("year", "state", "municipality", "typology", "category", "measure", "value",
                      "municipality_code", "geometry")


def add_state_rate(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    out = enrich.add_state_rate(ctx.state_panel(), ctx.population(), ctx.t.federal_units)
    return out.select("date", "state", "typology", "category", "measure", "value", "population_year", "rate_100k")


def attach_state_geometry(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    out = enrich.attach_state_geometry(ctx.state_yearly(), ctx.boundaries(), ctx.t.federal_units)
    return out.select("year", "state", "typology", "category", "measure", "value", "geometry")


def rollup_to_state(spark: SparkSession, folder: str) -> DataFrame:
    """Municipal yearly values summed to states, with state-level rates and boundaries."""
    ctx = Context(spark, folder)
    summed = rollups.rollup_to_state_values(ctx.yearly())
    rated = enrich.add_state_rate(summed, ctx.population(), ctx.t.federal_units)
    out = enrich.attach_state_geometry(rated, ctx.boundaries(), ctx.t.federal_units)
    return out.select("year", "state", "typology", "measure", "value", "rate_100k", "geometry")


# Filters, as a user calls them.

def _filtered(spark: SparkSession, folder: str, apply) -> DataFrame:
    ctx = Context(spark, folder)
    return apply(ctx, ctx.panel())


def filter_panel_by_years(spark: SparkSession, folder: str) -> DataFrame:
    return _filtered(spark, folder, lambda c, p: filters.filter_years(p, [2016, range(2018, 2021)]))


def filter_panel_by_states(spark: SparkSession, folder: str) -> DataFrame:
    return _filtered(spark, folder, lambda c, p: filters.filter_states(
        p, ["sp", "Minas Gerais", "RIO DE JANEIRO"], c.t.federal_units))


def filter_panel_by_typologies(spark: SparkSession, folder: str) -> DataFrame:
    return _filtered(spark, folder, lambda c, p: filters.filter_typologies(
        p, ["latrocinio", "Roubo seguido de morte", "ROUBO DE VEICULOS"], c.t.indicator_catalog, c.t.indicator_aliases))


def filter_panel_by_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _filtered(spark, folder, lambda c, p: filters.filter_categories(p, ["drugs", "firearms"]))


def filter_panel_by_municipality_names(spark: SparkSession, folder: str) -> DataFrame:
    return _filtered(spark, folder, lambda c, p: filters.filter_municipality_names(c.panel(keys=True), ["NOVA ITAPORA", "Lugar Inexistente"]).drop("name_key"))


def largest_registry_codes(population: DataFrame, registry: DataFrame, n: int = 3) -> list[int]:
    """Codes of the ``n`` registry places with the largest population in the registry year, ties by code."""
    year = P.registry_year(population)
    pops = population.where(F.col("level") == "municipality").join(
        F.broadcast(year), F.col("year") == F.col("registry_year"), "left_semi"
    ).select(F.col("code").try_cast("bigint").alias("code"), "population")
    ranked = registry.select("code").join(pops, "code").orderBy(F.col("population").desc(), F.col("code").asc())
    return [r["code"] for r in ranked.limit(n).collect()]


def filter_panel_by_municipality_codes(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    registry = ctx.registry()
    codes = largest_registry_codes(ctx.population(), registry)
    return filters.filter_municipality_codes(ctx.panel(keys=True), codes, registry).drop("name_key")


# Quality reports.

def state_total_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.state_total_coverage(Context(spark, folder).store().summary())


def slice_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.slice_vocabulary(Context(spark, folder).store().summary())


def ambiguous_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ambiguous_municipalities(Context(spark, folder).store().summary())


def unmatched_lookups(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    rated = enrich.add_municipal_rate(ctx.yearly(keys=True), ctx.population(), ctx.t.federal_units, keep_population=True)
    coded = enrich.add_municipality_code(rated, ctx.registry())
    return quality.unmatched_lookups(coded)


def unmapped_indicators(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return quality.unmapped_indicators(with_label(ctx.current_rows(), ctx.cells))


def explain_empty_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Why a request for an indicator finds no rows, for every municipality and year."""
    ctx = Context(spark, folder)
    return quality.explain_empty_answers(
        ctx.panel(keys=True), ctx.registry(), ctx.t.indicator_catalog, MUNICIPAL_FIRST_YEAR, REPORT_LAST_YEAR
    )


def suggest_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Closest known names for municipalities without a code and for unknown indicator labels."""
    ctx = Context(spark, folder)
    return name_matches.suggest_name_matches(ctx.panel(keys=True), ctx.registry(), ctx.t.indicator_catalog, ctx.t.indicator_aliases)


def municipal_rolling_rates(spark: SparkSession, folder: str) -> DataFrame:
    """One monthly series for every municipality and indicator, with totals and rates over twelve months."""
    ctx = Context(spark, folder)
    return series.municipal_rolling_rates(ctx.panel(keys=True), ctx.registry(), ctx.population(), ctx.t.federal_units)


def reporting_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Months each state left unreported, so that partial years aren't read as falling figures."""
    return comparison.reporting_completeness(Context(spark, folder).panel())


def breakdown_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly state figures by agent, weapon and age band, which the panel sums away."""
    ctx = Context(spark, folder)
    accepted = M.accepted_workbook_rows(ctx.t.vde_raw, ctx.t.federal_units, ctx.versions)
    return comparison.breakdown_profile(
        M.harmonized_rows(accepted, *ctx.vocab(), ctx.cells, keep=tuple(comparison.DIMENSIONS.values()))
    )


def compare_series_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How far the municipal and the state series disagree where both report."""
    ctx = Context(spark, folder)
    return comparison.compare_series_overlap(ctx.panel(), ctx.state_panel(), ctx.t.indicator_catalog)


# Reconciliation.

def audit_municipal_panel(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return audit.audit_municipal_panel(ctx.harmonized_current(), ctx.panel())


def audit_state_panel(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    fu, cat, al = ctx.vocab()
    return audit.audit_state_panel(ctx.t.classic_raw, fu, cat, al, ctx.state_panel())


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    fu, cat, al = ctx.vocab()
    m = audit.audit_municipal_panel(ctx.harmonized_current(), ctx.panel())
    s = audit.audit_state_panel(ctx.t.classic_raw, fu, cat, al, ctx.state_panel())
    return audit.labelled_reports(m, s)


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_summary(_reports(spark, folder))


def top_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    return audit.top_discrepancies(_reports(spark, folder))


def one_sided_groups(spark: SparkSession, folder: str) -> DataFrame:
    return audit.one_sided_groups(_reports(spark, folder))


# User queries.

def query_municipal_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Pernambuco's monthly homicides in 2019 and 2020, asked with tolerant arguments."""
    ctx = Context(spark, folder)
    fu, cat, al = ctx.vocab()
    return query_municipal(ctx.panel(keys=True), fu, cat, al, state="pernambuco", typology="HOMICIDIO", year=[2019, 2020])


def query_municipal_yearly_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Bahia's yearly victim indicators with rates, codes and boundaries, all years."""
    ctx = Context(spark, folder)
    fu, cat, al = ctx.vocab()
    return query_municipal(
        ctx.panel(keys=True), fu, cat, al, state="Bahia", category="victims", granularity="year",
        relative=True, geometry=True, population=ctx.population(), registry=ctx.registry(),
        boundaries=ctx.boundaries(),
    )


def query_municipal_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly figures with rates of the three most populous registry places, asked by seven-digit code."""
    ctx = Context(spark, folder)
    fu, cat, al = ctx.vocab()
    registry = ctx.registry()
    codes = largest_registry_codes(ctx.population(), registry)
    return query_municipal(
        ctx.panel(keys=True), fu, cat, al, municipality=codes, granularity="year",
        relative=True, population=ctx.population(), registry=registry,
    )


REQUESTS = {
    1: {"state": "pernambuco", "typology": "HOMICIDIO", "year": [2019, 2020]},
    2: {"state": "sp", "municipality": "nova ITAPORA", "category": "victims"},
    3: {"state": "Bahia", "category": "drugs", "year": 2021},
    4: {"state": "Atlântida"},
}


def answer_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Several users' requests, one of them invalid, answered from the same stored panel."""
    ctx = Context(spark, folder)
    return answer_requests(ctx.panel(keys=True), *ctx.vocab(), ctx.population(), REQUESTS)


def query_state_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly vehicle robberies of Pernambuco and São Paulo from the closed state series."""
    ctx = Context(spark, folder)
    fu, cat, al = ctx.vocab()
    return S.query_state(ctx.state_panel(), fu, cat, al, state=["pe", "São Paulo"], typology="roubo de veiculo")


def query_state_yearly_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Every state and indicator by year with rates per 100,000 and state boundaries."""
    ctx = Context(spark, folder)
    fu, cat, al = ctx.vocab()
    return S.query_state(
        ctx.state_panel(), fu, cat, al, granularity="year", relative=True, geometry=True,
        population=ctx.population(), boundaries=ctx.boundaries(),
    )


def rank_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Pernambuco's places ranked by yearly intentional-homicide rate within each year."""
    ctx = Context(spark, folder)
    yearly = ctx.yearly(keys=True).where((F.col("state") == "PE") & (F.col("typology") == "Homicídio doloso"))
    rated = enrich.add_municipal_rate(yearly, ctx.population(), ctx.t.federal_units)
    return rank_rows(rated)

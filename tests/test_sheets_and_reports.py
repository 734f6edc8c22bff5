"""Landed sheets, revisions, request batches and reports, with rows and figures made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crimepanel import jobs
from crimepanel.functions.layout import LayoutError, conform_municipal_layout
from crimepanel.operators import comparison
from crimepanel.plans import municipal as M
from crimepanel.plans import sheets, state
from crimepanel.plans.requests import answer_requests
from crimepanel.plans.revisions import first_versions, panel_revisions, republished_years
from crimepanel.sources.population import load_population
from tests import fixtures as fx

LAYOUTS = "path string, series string, file_year int, header array<string>"
ROWS = "row_id long, path string, cells array<string>"


@pytest.fixture(scope="module")
def vocabulary(spark):
    return fx.units(spark), fx.catalog(spark), fx.aliases(spark)


def test_headers_in_any_spelling_and_order(spark, vocabulary, scratch):
    layouts = spark.createDataFrame([
        ("a", "municipal", 2020, ["UF", "Município", "EVENTO", "Data / Referência", None, "Total-Vítima"]),
        ("b", "municipal", 2020, [" total_vitima ", " ", "data-referencia", "evento", "MUNICIPIO", "uf"]),
        ("lacks", "municipal", 2020, ["UF", "Município", "Data Referência"]),
        ("twice", "state", 2020, ["UF", "uf ", "Tipo Crime", "Ano", "Mês", "Ocorrências", "MES"]),
        ("bad date", "municipal", 2021, ["uf", "municipio", "evento", "data_referencia", "total"]),
        ("s", "state", 2020, ["Mês", "UF", "Tipo Crime", "Ano", "Ocorrências"]),
    ], LAYOUTS)
    cells = [
        ("a", ["PE", "Serra Clara", "Estupro", "2020-01-01", "x", "2"]), ("a", ["PE", "Serra Clara", "Estupro", "2020-01-01"]),
        ("b", ["3", None, "2020-01-01", "ESTUPRO", "Serra Clara", "Pernambuco"]), ("lacks", ["PE"]), ("twice", ["PE"]), ("twice", []),
        ("bad date", ["PE", "x", "Estupro", "2021-01-01", "1"]), ("bad date", ["PE", "x", "Estupro", "31/02/2021", "1"]),
        ("no layout", ["PE"]), ("s", ["março", "Bahia", "latrocinio", "2020", "7"]),
    ]
    rows = spark.createDataFrame([(i, *c) for i, c in enumerate(cells)], ROWS)
    panel = sheets.build_panel_from_sheets(spark, layouts, rows, *vocabulary, scratch).collect()
    assert [(r.file_year, r.date, r.state, r.municipality, r.typology, r.value) for r in panel] == [
        (2020, dt.date(2020, 1, 1), "PE", "Serra Clara", "Estupro", 5.0)
    ]
    assert [(r.state, r.typology, r.value) for r in spark.read.parquet(f"{scratch}/state/state_panel").collect()] == [("BA", "Latrocínio", 7.0)]
    refused = {r.path: r for r in spark.read.parquet(f"{scratch}/refused_layouts").collect()}
    assert {p: (r.missing, r.repeated, r.rows) for p, r in refused.items()} == {
        "lacks": (["evento"], [], 1), "twice": ([], ["mes", "uf"], 2)
    }
    assert refused["twice"].found == ["uf", "uf", "tipo_crime", "ano", "mes", "ocorrencias", "mes"]


def test_headers_that_mean_the_same_are_refused(spark):
    with pytest.raises(LayoutError, match="uf"):
        conform_municipal_layout(spark.createDataFrame([("a", "b")], "`UF` string, `uf ` string"))


def test_revisions_show_only_changed_figures(spark, vocabulary):
    def row(place, month, n, day, file="a", year=2020):
        return fx.raw_row("PE", place, "Estupro", f"{year}-{month:02d}-01", total_vitima=n, source_file=file, file_year=year,
                          published_at=f"2024-01-{day:02d} 00:00:00")

    raw = spark.createDataFrame([
        row("Serra Clara", 1, "5", 1), row("Serra Clara", 2, "5", 1), row("Serra Clara", 3, "5", 1), row(None, 4, None, 1),
        row("SERRA CLARA", 1, "5", 2), row("Serra Clara", 2, "6", 2), row("Serra Clara", 5, "1", 2), row(None, 4, "2", 2),
        row("Serra Clara", 1, "9", 1, "other", 2021),
    ], fx.RAW_SCHEMA)
    versions = M.workbook_versions(raw, vocabulary[0])
    first = M.municipal_panel(raw, *vocabulary, first_versions(versions))
    found = panel_revisions(first, M.municipal_panel(raw, *vocabulary, versions)).collect()
    assert sorted((r.date.month, r.status, r.first_value, r.current_value, r.change) for r in found) == [
        (2, "revised", 5.0, 6.0, 1.0), (3, "removed", 5.0, None, None), (4, "revised", None, 2.0, None), (5, "added", None, 1.0, None)
    ]
    assert [r.file_year for r in republished_years(versions).collect()] == [2020]


def test_one_invalid_request_does_not_stop_the_others(spark, vocabulary):
    panel = M.municipal_panel(fx.workbook_2023(spark), *vocabulary)
    population = load_population(fx.sidra_files(spark), fx.no_landed_files(spark))
    requests = {1: {"state": "pe", "typology": "homicidio"}, 2: {"state": "Atlântida"}, 3: {"state": "sp", "category": "fire_dept"}, 4: {"municipality": "nowhere"}}
    rows = {(r.request, r.position): r for r in answer_requests(panel, *vocabulary, population, requests).collect()}
    assert sorted(rows) == [(1, 1), (1, 2), (2, 1), (3, 1)]
    assert [rows[1, i].municipality for i in (1, 2)] == ["Porto Velado", "Serra Clara"] and rows[1, 2].population_year == 2023
    assert rows[1, 2].rate_100k == pytest.approx(rows[1, 2].value / 150000 * 100000)
    assert rows[2, 1].error and rows[2, 1].state is None and not rows[3, 1].error
    only_errors = answer_requests(panel, *vocabulary, population, {7: {"year": 1900}})
    assert [(r.request, r.error) for r in only_errors.collect()] == [(7, True)]


def panel_of(spark, rows):
    return spark.createDataFrame([(2020, dt.date(y, m, 1), s, p, t, "x", "victims", v, None, None, None) for y, m, s, p, t, v in rows], M.PANEL_SCHEMA)


def test_series_are_compared_but_never_merged(spark, vocabulary):
    municipal = panel_of(spark, [(2020, 1, "PE", "a", "Latrocínio", 2.0), (2020, 2, "PE", None, "Latrocínio", 3.0), (2020, 1, "PE", "a", "Estupro", 9.0),
                                 (2023, 1, "PE", "a", "Latrocínio", 1.0), (2021, 1, "BA", "a", "Latrocínio", None)])
    closed = panel_of(spark, [(2020, 1, "PE", None, "Latrocínio", 4.0), (2020, 1, "PE", None, "Latrocínio", 4.0), (2021, 1, "BA", None, "Latrocínio", 0.0)])
    rows = comparison.compare_series_overlap(municipal, closed, vocabulary[1]).collect()
    assert sorted((r.year, r.state, r.municipal_value, r.state_value, r.gap, r.ratio) for r in rows) == [
        (2020, "PE", 5.0, 8.0, -3.0, 0.625), (2021, "BA", None, 0.0, None, None)
    ]


def test_breakdown_shares_add_up(spark):
    rows = spark.createDataFrame(
        [("Revólver", None, " ", 3.0), (" REVOLVER", None, None, 1.0), (None, None, None, 4.0), ("faca", None, None, None)],
        "arma string, agente string, faixa_etaria string, value double",
    ).select(F.lit(dt.date(2020, 5, 1)).alias("date"), F.lit("PE").alias("state"), F.lit("t").alias("typology"), F.lit("units").alias("measure"), "*")
    found = {(r.dimension, r.label): (r.value, r.share) for r in comparison.breakdown_profile(rows).collect()}
    assert found == {("weapon", "revolver"): (4.0, 0.5), ("weapon", None): (4.0, 0.5), ("weapon", "faca"): (None, None),
                     ("agent", None): (8.0, 1.0), ("age_band", None): (8.0, 1.0)}


def test_unreported_months(spark):
    rows = [(2018, m, "PE", "a", "t", 0.0) for m in range(1, 13)] + [(2020, 3, "PE", "a", "t", 1.0), (2020, 4, "PE", "a", "t", None), (2020, 1, "BA", "a", "t", None)]
    found = {r.year: r for r in comparison.reporting_completeness(panel_of(spark, rows)).collect()}
    assert sorted(found) == [2018, 2019, 2020] and found[2018].complete and found[2018].missing_months == []
    assert found[2019].months_reported == 0 and found[2020].missing_months == [1, 2, *range(4, 13)]


def test_queries_share_a_stored_panel_until_a_table_changes(spark, vocabulary, scratch, capfd):
    for name, table in zip(["vde_raw", *jobs.PANEL_TABLES[1:]], [fx.workbook_2023(spark), *vocabulary]):
        table.write.parquet(f"{scratch}/{name}.parquet")
    first, again = (jobs.Context(spark, scratch).panel() for _ in range(2))
    assert first.inputFiles() == again.inputFiles() and first.count() == M.municipal_panel(fx.workbook_2023(spark), *vocabulary).count()
    again.where(F.col("file_year").isin(2023) & (F.col("state") == "PE")).explain()
    plan = capfd.readouterr().out
    assert "file_year" in plan.split("PartitionFilters: [")[1].split("]")[0] and "EqualTo(state,PE)" in plan
    fx.workbook_2023(spark).limit(1).write.mode("overwrite").parquet(f"{scratch}/vde_raw.parquet")
    assert jobs.Context(spark, scratch).panel().count() == 1


def test_state_queries_with_rates_and_boundaries(spark, vocabulary):
    panel = panel_of(spark, [(2022, 1, "PE", None, "Latrocínio", 12.0), (2022, 1, "BA", None, "Latrocínio", 1.0)])
    population = load_population(fx.sidra_files(spark, (2022,)), fx.no_landed_files(spark))
    boundaries = spark.createDataFrame([("state", "26", "g")], "level string, codarea string, geometry string")
    for granularity in ("month", "year"):
        rows = state.query_state(panel, *vocabulary, granularity=granularity, relative=True, geometry=True, population=population, boundaries=boundaries).collect()
        assert [(r.state, r.population_year, r.geometry) for r in rows] == [("BA", 2022, None), ("PE", 2022, "g")]
        assert rows[1].rate_100k == pytest.approx(12 / 12.003)

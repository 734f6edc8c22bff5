import datetime as dt

import pytest
from pyspark.sql import functions as F

from crimepanel.operators import filters
from crimepanel.plans import municipal as M
from crimepanel.plans import state as S
from crimepanel.plans.queries import query_municipal
from tests import fixtures as fx


@pytest.fixture(scope="module")
def panel(spark):
    return M.municipal_panel(fx.workbook_2023(spark), fx.units(spark), fx.catalog(spark), fx.aliases(spark)).cache()


def test_typology_arguments_fold_and_use_aliases(spark):
    cat, al = fx.catalog(spark), fx.aliases(spark)
    assert filters.resolve_typology_arguments(["latrocinio", "Roubo seguido de morte", "ROUBO DE VEICULOS"], cat, al) == [
        "Latrocínio", "Roubo de veículo"]
    with pytest.raises(ValueError, match="catalog lists"):
        filters.resolve_typology_arguments("crime inexistente", cat, al)


def test_state_arguments(spark):
    fu = fx.units(spark)
    assert filters.resolve_state_arguments(["pe", " Pernambuco ", "são paulo", "SAO PAULO"], fu) == ["PE", "SP"]
    with pytest.raises(ValueError, match="valid abbreviations"):
        filters.resolve_state_arguments("ZZ", fu)


def test_bad_arguments_are_errors(spark, panel):
    fu, cat, al = fx.units(spark), fx.catalog(spark), fx.aliases(spark)
    for kwargs in [dict(state=["PE", "Atlântida"]), dict(typology="Roubo de nuvens"), dict(category="Victims"), dict(category=[]),
                   dict(year="2023"), dict(year=[2023, 2090]), dict(granularity="week"), dict(municipality=["Serra Clara", 2699001])]:
        with pytest.raises(ValueError):
            query_municipal(panel, fu, cat, al, **kwargs)


def test_years_choose_files_and_rows(spark):
    late = fx.raw_row("PE", "Serra Clara", "Estupro", "2022-12-01", total_vitima="2")
    raw = fx.workbook_2023(spark).unionByName(spark.createDataFrame([late], fx.RAW_SCHEMA))
    panel = M.municipal_panel(raw, fx.units(spark), fx.catalog(spark), fx.aliases(spark))
    assert filters.filter_years(panel, 2023).where(F.year("date") == 2022).count() == 0
    assert filters.filter_years(panel, [range(2022, 2024)]).where(F.year("date") == 2022).count() == 1


def test_empty_results_explained_by_reports(spark, panel):
    from crimepanel.operators.quality import slice_vocabulary, state_total_coverage, summarise

    fu, cat, al = fx.units(spark), fx.catalog(spark), fx.aliases(spark)
    assert query_municipal(panel, fu, cat, al, state="PE", municipality="Serra Clara", typology="roubo de carga").count() == 0
    cov = state_total_coverage(summarise(panel.where(F.col("state") == "PE"))).where(F.col("typology") == "Roubo de carga").first()
    assert cov["has_state_total"] and cov["only_state_total"]
    vocab = slice_vocabulary(summarise(panel.where(F.col("state") == "PE"))).first()
    assert "Roubo de carga" in vocab["typologies"] and "Latrocínio" not in vocab["typologies"]


def test_municipality_names_match_folded(spark, panel):
    out = filters.filter_municipality_names(panel, ["SAO  BRANDAO", "Lugar Inexistente"])
    assert {r["municipality"] for r in out.collect()} == {"São Brandão"}


def test_state_series(spark, scratch):
    rows = [("classic/x.xlsx", uf, tc, ano, mes, occ) for uf, tc, ano, mes, occ in [
        ("Pernambuco", "Roubo de veículo", "2021", "março", "10"),
        ("pernambuco ", "roubo de veiculo", "2021", "ABRIL", "12.0"),
        ("BAHIA", "Roubo seguido de morte", "2022", "Marco", "3"),
        ("BAHIA", "Roubo seguido de morte", "2022", "Marco", "3"),
    ]]
    classic = spark.createDataFrame(rows, "source_file STRING, uf STRING, tipo_crime STRING, ano STRING, mes STRING, ocorrencias STRING")
    fu, cat, al = fx.units(spark), fx.catalog(spark), fx.aliases(spark)
    stored = S.build_state_panel(spark, classic, fu, cat, al, scratch)
    got = sorted((r["date"], r["state"], r["typology"], r["category"], r["value"]) for r in stored.collect())
    assert got[0] == (dt.date(2021, 3, 1), "PE", "Roubo de veículo", "occurrences", 10.0)
    assert len(got) == 4
    pe = S.query_state(stored, fu, cat, al, state="pernambuco", typology="roubo de veiculo")
    assert pe.count() == 2
    with pytest.raises(ValueError):
        S.query_state(stored, fu, cat, al, year=2023)
    bad = classic.unionByName(spark.createDataFrame([("classic/x.xlsx", "Narnia", "Roubo de veículo", "2021", "maio", "1")], classic.schema))
    with pytest.raises(S.StatePanelError):
        S.build_state_panel(spark, bad, fu, cat, al, scratch + "/bad")

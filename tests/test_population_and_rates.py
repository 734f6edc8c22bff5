import datetime as dt

import pytest
from pyspark.sql import functions as F

from crimepanel.operators import enrich
from crimepanel.operators.rollups import rollup_yearly
from crimepanel.plans import municipal as M
from crimepanel.sources import landing as LD
from crimepanel.sources import population as P
from tests import fixtures as fx


def _population(spark, years=(2023,)):
    return P.load_population(fx.sidra_files(spark, years), fx.no_landed_files(spark))


def test_load_population_drops_header_and_suppressed_values(spark):
    pop = _population(spark)
    rows = {(r["level"], r["code"]): r for r in pop.collect()}
    assert rows[("state", "26")]["population"] == 1200300
    assert rows[("municipality", "2699001")]["label"] == "Serra Clara (PE)"
    assert ("municipality", "2999002") not in rows
    assert all(r["year"] == 2023 for r in rows.values())
    assert len(rows) == 3 + 5


def test_invalid_responses_are_not_loaded(spark):
    good = fx.sidra_body("3", fx.STATE_PLACES)
    files = spark.createDataFrame(
        [("populacao/a.json", "state", 2023, good[: len(good) // 2]),
         ("populacao/b.json", "state", 2022, "Erro: serviço indisponível"),
         ("populacao/c.json", "state", 2021, good.replace("2023", "2021"))],
        "path STRING, level STRING, request_year INT, body STRING",
    )
    pop = P.load_population(files, fx.no_landed_files(spark))
    assert sorted({r["year"] for r in pop.collect()}) == [2021]


def test_split_place_label_and_registry(spark):
    labels = P.split_place_label(fx.sidra_files(spark), fx.no_landed_files(spark), fx.units(spark))
    got = {r["code"]: (r["name"], r["state"]) for r in labels.collect()}
    assert got["2699002"] == ("Porto Velado", "PE") and got["2699003"] == ("Monte Azulado", "PE")
    reg = P.build_municipality_registry(_population(spark), fx.units(spark))
    keys = {(r["name_key"], r["state"]): r["code"] for r in reg.collect()}
    assert keys[("serra clara", "PE")] == 2699001 and keys[("sao brandao", "SP")] == 3599001


def test_stand_in_years_follow_the_fallback_order(spark):
    pop = _population(spark, years=(2015, 2017, 2021))
    years = P.population_for_years(spark, pop, 2013, 2024).where(F.col("level") == "state")
    got = {r["year"]: r["population_year"] for r in years.collect()}
    assert got[2016] == 2015 and got[2018] == 2017 and got[2019] == 2017 and got[2020] == 2021
    assert got[2013] is None and got[2024] is None
    assert got[2014] == 2015 and got[2022] == 2021 and got[2023] == 2021


def test_municipal_rate(spark):
    panel = M.municipal_panel(fx.workbook_2023(spark), fx.units(spark), fx.catalog(spark), fx.aliases(spark))
    yearly = rollup_yearly(panel)
    rated = enrich.add_municipal_rate(yearly, _population(spark), fx.units(spark))
    assert rated.count() == yearly.count()
    (place,) = rated.where((F.col("municipality") == "Serra Clara")).collect()
    assert place["rate_100k"] == pytest.approx(516 / 150000 * 100000)
    assert place["population_year"] == 2023
    totals = rated.where(F.col("municipality") == "NÃO INFORMADO").collect()
    assert totals and all(r["rate_100k"] is None for r in totals)


def test_rate_fails_without_any_stand_in(spark):
    panel = M.municipal_panel(fx.workbook_2023(spark), fx.units(spark), fx.catalog(spark), fx.aliases(spark))
    rated = enrich.add_municipal_rate(rollup_yearly(panel), _population(spark, years=(2015,)), fx.units(spark))
    with pytest.raises(Exception, match="no municipality population"):
        rated.collect()


def test_state_rate_uses_state_population(spark):
    df = spark.createDataFrame([(dt.date(2023, 3, 1), "PE", 90.0), (dt.date(2023, 3, 1), "RJ", 5.0)],
                               "date DATE, state STRING, value DOUBLE")
    rows = {r["state"]: r for r in enrich.add_state_rate(df, _population(spark), fx.units(spark)).collect()}
    assert rows["PE"]["rate_100k"] == pytest.approx(90 / 1200300 * 100000)
    assert rows["RJ"]["rate_100k"] is None


def test_landed_file_rules(spark):
    import datetime as dt2

    ts = dt2.datetime(2025, 1, 1)
    landed = spark.createDataFrame(
        [("vde/a.xlsx.part", 5000, ts, b"PK\x03\x04xxxx"),
         ("vde/b.xlsx", 500, ts, b"PK\x03\x04xxxx"),
         ("vde/c.xlsx", 5000, ts, b"<!DOCTYP"),
         ("vde/d.xlsx", 5000, ts, b"PK\x03\x04xxxx"),
         ("populacao/uf_2023.json", 100, ts, b'[{"NC":"'),
         ("populacao/uf_2022.json", 100, ts, b"Erro: pa")],
        "path STRING, size_bytes BIGINT, modified_at TIMESTAMP, head BINARY",
    )
    sidra = spark.createDataFrame(
        [("populacao/uf_2023.json", "state", 2023, fx.sidra_body("3", fx.STATE_PLACES)),
         ("populacao/uf_2022.json", "state", 2022, "Erro: serviço indisponível")],
        "path STRING, level STRING, request_year INT, body STRING",
    )
    got = {r["path"]: (r["ok"], r["reason"]) for r in LD.validate_landed_files(landed, sidra).collect()}
    assert got == {
        "vde/a.xlsx.part": (False, "partial"), "vde/b.xlsx": (False, "too_small"),
        "vde/c.xlsx": (False, "not_zip"), "vde/d.xlsx": (True, None),
        "populacao/uf_2023.json": (True, None), "populacao/uf_2022.json": (False, "bad_json"),
    }
    inv = LD.inventory_landed_files(landed).collect()
    assert [r["rank"] for r in inv] == list(range(1, 7))
    assert [r["file"] for r in inv][:4] == ["vde/a.xlsx.part", "vde/c.xlsx", "vde/d.xlsx", "vde/b.xlsx"]

import datetime as dt

from pyspark.sql import functions as F

from crimepanel.operators.rollups import rollup_yearly
from crimepanel.plans import municipal as M
from crimepanel.plans.store import PanelStore, build_municipal_panel
from tests import fixtures as fx


def _panel(spark, raw=None):
    raw = raw if raw is not None else fx.workbook_2023(spark)
    return M.municipal_panel(raw, fx.units(spark), fx.catalog(spark), fx.aliases(spark))


def _rows(df, **where):
    cond = F.lit(True)
    for k, v in where.items():
        cond = cond & (F.col(k) == v)
    return df.where(cond).collect()


def test_monthly_series_and_yearly_rollup(spark):
    panel = _panel(spark)
    place = _rows(panel, municipality="Serra Clara", typology="Homicídio doloso")
    assert len(place) == 12
    yearly = rollup_yearly(panel)
    assert _rows(yearly, municipality="Serra Clara", typology="Homicídio doloso")[0]["value"] == 516
    assert _rows(yearly, municipality="Porto Velado")[0]["value"] == 54
    pe = panel.where((F.col("state") == "PE") & (F.col("typology") == "Homicídio doloso"))
    assert pe.count() == 24
    assert pe.agg(F.sum("value")).first()[0] == 570


def test_duplicates_collapse_with_sex_columns(spark):
    (row,) = _rows(_panel(spark), municipality="São Brandão", typology="Estupro")
    assert row["value"] == 23 and row["female"] == 18 and row["male"] == 5 and row["unspecified"] is None


def test_weight_serial_alias_and_unknown(spark):
    panel = _panel(spark)
    (kg,) = _rows(panel, typology="Apreensão de cocaína")
    assert kg["measure"] == "kg" and abs(kg["value"] - 7.35) < 1e-9
    (serial,) = _rows(panel, municipality="Baía Alta")
    assert serial["date"] == dt.date(2023, 9, 1)
    (alias,) = _rows(panel, municipality="Lagoa Mansa")
    assert (alias["typology"], alias["measure"], alias["value"], alias["state"]) == ("Roubo de veículo", "occurrences", 31, "BA")
    (new,) = _rows(panel, typology="Indicador Inventado")
    assert (new["category"], new["measure"], new["value"]) == ("other", "occurrences", 17)
    assert _rows(panel, typology="Estupro de vulnerável")[0]["category"] == "victims"
    assert len(_rows(panel, municipality="NÃO INFORMADO", typology="Roubo de carga")) == 2


def test_breakdowns_zero_and_null_totals(spark):
    panel = _panel(spark)
    assert _rows(panel, typology="Arma de fogo apreendida")[0]["value"] == 13
    missing = _rows(panel, typology="Pessoa desaparecida")
    assert sorted(r["value"] for r in missing) == [9, 9, 9]
    assert _rows(panel, typology="Pessoa localizada")[0]["value"] == 7
    # An alias whose key equals another catalog name does not double the row.
    assert len(_rows(panel, typology="Vistoria técnica")) == 1


def test_rejected_file_contributes_nothing(spark):
    bad = [
        fx.raw_row("PE", "Serra Clara", "Estupro", "2023-01-01", total_vitima="1", source_file="vde/b.xlsx"),
        fx.raw_row("", "Serra Clara", "Estupro", "2023-01-01", total_vitima="1", source_file="vde/b.xlsx"),
        fx.raw_row("PE", "Serra Clara", "Estupro", "31/02/2023", total_vitima="1", source_file="vde/b.xlsx"),
    ]
    raw = fx.workbook_2023(spark).unionByName(spark.createDataFrame(bad, fx.RAW_SCHEMA))
    versions = M.workbook_versions(raw, fx.units(spark))
    rejected = M.rejected_workbook_files(versions).collect()
    assert [(r["source_file"], r["rows"], r["bad_state_rows"], r["bad_date_rows"]) for r in rejected] == [("vde/b.xlsx", 3, 1, 1)]
    assert _panel(spark, raw).count() == _panel(spark).count()


def test_latest_publication_replaces_file(spark):
    old = [fx.raw_row("PE", "Serra Clara", "Estupro", "2023-01-01", total_vitima="9", published_at="2024-01-01 00:00:00"),
           fx.raw_row("PE", "Porto Velado", "Estupro", "2023-01-01", total_vitima="4", published_at="2024-01-01 00:00:00")]
    new = [fx.raw_row("PE", "Serra Clara", "Estupro", "2023-01-01", total_vitima="10", published_at="2024-06-01 00:00:00")] * 2
    raw = spark.createDataFrame(old + new, fx.RAW_SCHEMA)
    current = M.current_workbook_rows(raw, fx.units(spark))
    assert current.count() == 2
    panel = _panel(spark, raw).collect()
    assert [(r["municipality"], r["value"]) for r in panel] == [("Serra Clara", 20.0)]


def test_result_independent_of_partitioning(spark):
    raw = fx.workbook_2023(spark)
    a = sorted(map(tuple, _panel(spark, raw).collect()), key=repr)
    b = sorted(map(tuple, _panel(spark, raw.repartition(7)).collect()), key=repr)
    assert a == b


def test_stored_panel_round_trip(spark, scratch):
    raw = fx.workbook_2023(spark)
    stored = build_municipal_panel(spark, raw, fx.units(spark), fx.catalog(spark), fx.aliases(spark), scratch)
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, _panel(spark, raw).collect()), key=repr)
    manifest = PanelStore(spark, scratch).publications().where("is_current").collect()
    assert [(r["file_year"], r["source_file"]) for r in manifest] == [(2023, "vde/municipal_2023_00.xlsx")]

"""Stored panels after files moved, left or were refused, and lookups with repeated keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crimepanel.operators import enrich, filters
from crimepanel.plans import municipal as M
from crimepanel.plans.export import export_panel_csv
from crimepanel.plans.queries import query_municipal
from crimepanel.plans.store import PanelStore, build_municipal_panel
from crimepanel.sources.boundaries import boundary_files_lacking_codarea
from tests import fixtures as fx


def rows(spark, *items):
    return spark.createDataFrame(
        [fx.raw_row(uf, "Serra Clara", "Estupro", f"{year}-01-01", total_vitima=str(n), source_file=file, file_year=year,
                    published_at=f"2024-01-{day:02d} 00:00:00") for file, year, day, uf, n in items],
        fx.RAW_SCHEMA,
    )


FIRST = [("a", 2018, 1, "PE", 5), ("b", 2018, 1, "PE", 7), ("c", 2020, 1, "PE", 1)]
CHANGES = {
    "moved to another year": [*FIRST, ("a", 2019, 2, "PE", 6)],
    "withdrawn": FIRST[1:],
    "last file of its year withdrawn": FIRST[:2],
    "refused": [(f, y, d + 1, "", n) for f, y, d, _, n in FIRST],
}


def found(panel):
    return sorted((r["file_year"], r["value"]) for r in panel.collect())


@pytest.mark.parametrize("change", CHANGES)
def test_refresh_equals_a_full_build(spark, scratch, change):
    vocabulary = fx.units(spark), fx.catalog(spark), fx.aliases(spark)
    build_municipal_panel(spark, rows(spark, *FIRST), *vocabulary, scratch)
    now = rows(spark, *CHANGES[change])
    store = PanelStore(spark, scratch)
    years = store.refresh(now, *vocabulary)
    assert years and found(store.panel()) == found(M.municipal_panel(now, *vocabulary))
    assert store.refresh(now, *vocabulary) == []


def test_a_store_may_start_with_refused_files_only(spark, scratch):
    panel = build_municipal_panel(
        spark, rows(spark, ("a", 2018, 1, "", 5)), fx.units(spark), fx.catalog(spark), fx.aliases(spark), scratch
    )
    assert panel.count() == 0


def test_csv_keeps_empty_text_null_and_quotes(spark, scratch):
    texts = ["", None, 'a "b", c', "line\nbreak", '""']
    panel = spark.createDataFrame(
        [(2020, dt.date(2020, 1, 1), "PE", t, "x", "y", "z", 1.5, None, 2, None) for t in texts], M.PANEL_SCHEMA
    )
    back = export_panel_csv(spark, panel, scratch + "/csv")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, panel.collect()))


def test_codes_with_several_names_are_all_known(spark):
    registry = spark.createDataFrame([("x", "PE", 1), ("y", "PE", 1), ("z", "PE", 1), ("w", "PE", 2)], "name_key string, state string, code long")
    panel = spark.createDataFrame([("PE", "W"), ("PE", "Y"), ("BA", "W")], "state string, municipality string")
    assert filters.filter_municipality_codes(panel, [1, 2], registry).count() == 2
    with pytest.raises(ValueError, match="3"):
        filters.filter_municipality_codes(panel, [1, 3], registry)


def test_repeated_areas_do_not_double_rows(spark):
    boundaries = spark.createDataFrame([("municipality", "0000001", "b"), ("municipality", "0000001", "a")], "level string, codarea string, geometry string")
    places = spark.createDataFrame([(1,), (None,)], "municipality_code long")
    got = enrich.attach_municipal_geometry(places, boundaries).collect()
    assert sorted((r.municipality_code or 0, r.geometry) for r in got if r.municipality_code) == [(1, "a")] and len(got) == 2


def test_boundary_files_without_codes(spark):
    features = spark.createDataFrame([("f", "state", "1"), ("f", "state", None), ("g", "state", "2")], "source_file string, level string, codarea string")
    assert [(r.source_file, r.features, r.features_without_codarea) for r in boundary_files_lacking_codarea(features).collect()] == [("f", 2, 1)]


@pytest.mark.parametrize("granularity,time", [("month", "date"), ("year", "year")])
def test_user_queries_are_sorted(spark, granularity, time):
    vocabulary = fx.units(spark), fx.catalog(spark), fx.aliases(spark)
    panel = M.municipal_panel(fx.workbook_2023(spark), *vocabulary).where(F.col("municipality").isNotNull())
    keys = ["state", "municipality", "typology", *["category", "measure"][: 2 * (time == "year")], time]
    got = [tuple(r[k] for k in keys) for r in query_municipal(panel, *vocabulary, granularity=granularity).collect()]
    assert got == sorted(got) and len(got) > 10

"""The lasting panel store, and the reports that read it."""

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crimepanel import jobs
from crimepanel.operators import quality
from crimepanel.operators.name_matches import suggest_name_matches
from crimepanel.operators.quality import explain_empty_answers
from crimepanel.plans import export
from crimepanel.plans import store as store_module
from crimepanel.plans.export import publish_yearly_tables
from crimepanel.plans.store import PanelStore
from tests import fixtures as fx
from tests.test_store_and_lookups import FIRST, found, rows


@pytest.fixture(scope="module")
def vocabulary(spark):
    return fx.units(spark), fx.catalog(spark), fx.aliases(spark)


#: Files a to c; a is corrected on the 2nd and then refused, b is new on the 3rd and never fit for use.
LANDED = [("a", 2018, 1, "PE", 5), ("a", 2018, 2, "PE", 6), ("a", 2018, 4, "", 6), ("b", 2019, 3, "", 1), ("c", 2020, 1, "PE", 1)]


def test_panels_of_each_day_stay_as_they_were(spark, scratch, vocabulary):
    store = PanelStore(spark, scratch)
    store.refresh(rows(spark, *LANDED), *vocabulary, dated=True)
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    assert store.versions() == days
    want = [[(2018, 5.0), (2020, 1.0)], [(2018, 6.0), (2020, 1.0)], [(2018, 6.0), (2020, 1.0)], [(2020, 1.0)]]
    assert [found(store.panel(day)) for day in days] == want and found(store.panel()) == want[-1]
    totals = defaultdict(list)
    for r in store.version_totals().collect():
        totals[r["version"]].append((r["year"], r["value"]))
    assert [sorted(totals[d]) for d in days] == want
    later = rows(spark, *LANDED, ("c", 2020, 5, "PE", 9))
    assert store.refresh(later, *vocabulary, dated=True) == [2020]
    assert [found(store.panel(day)) for day in days] == want and found(store.panel(dt.date(2024, 1, 5))) == [(2020, 9.0)]
    with pytest.raises(ValueError, match="no panel of"):
        store.panel(dt.date(2023, 1, 1))


def test_history_gives_the_panel_of_each_day(spark, scratch, vocabulary):
    # d's second edition repeats its figure, e leaves the panel on the 3rd and comes back with the figure it had.
    landed = [*LANDED, ("d", 2021, 1, "PE", 4), ("d", 2021, 3, "PE", 4), ("e", 2022, 2, "PE", 8), ("e", 2022, 3, "", 8), ("e", 2022, 4, "PE", 8)]
    store = PanelStore(spark, scratch)
    store.refresh(rows(spark, *landed), *vocabulary, dated=True)
    spans = store.history().collect()
    for day in store.versions():
        standing = [r for r in spans if r.valid_from <= day and (r.valid_to is None or day < r.valid_to)]
        assert sorted((r.file_year, r.value) for r in standing) == found(store.panel(day))
    day = lambda d: d and dt.date(2024, 1, d)
    assert sorted((r.file_year, r.value, r.valid_from, r.valid_to) for r in spans if r.file_year != 2022) == [
        (2018, 5.0, day(1), day(2)), (2018, 6.0, day(2), day(4)), (2020, 1.0, day(1), None), (2021, 4.0, day(1), None)
    ]
    assert {(r.valid_from, r.valid_to) for r in spans if r.file_year == 2022} == {(day(2), day(3)), (day(4), None)}


def test_stored_summaries_match_the_panel(spark, scratch, vocabulary):
    store = PanelStore(spark, scratch)
    assert store.summary().count() == 0
    store.refresh(rows(spark, *FIRST), *vocabulary)
    store.refresh(rows(spark, *FIRST, ("a", 2018, 2, "BA", 50)), *vocabulary)
    for report in (quality.state_total_coverage, quality.slice_vocabulary, quality.ambiguous_municipalities):
        stored, fresh = (sorted(map(str, report(s).collect())) for s in (store.summary(), quality.summarise(store.panel())))
        assert stored == fresh != []


def test_another_reader_keeps_the_last_whole_panel_while_a_refresh_stops_early(spark, scratch, vocabulary, monkeypatch):
    PanelStore(spark, scratch).refresh(rows(spark, *FIRST), *vocabulary)
    reader = PanelStore(spark, scratch)
    before = found(reader.panel())
    changed = rows(spark, *FIRST, ("a", 2018, 2, "PE", 50))
    stopping = PanelStore(spark, scratch)
    monkeypatch.setattr(stopping, "_build", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        stopping.refresh(changed, *vocabulary)
    assert found(reader.panel()) == before
    assert PanelStore(spark, scratch).refresh(changed, *vocabulary) == [2018]
    assert found(reader.panel()) == [(2018, 57.0), (2020, 1.0)]


def test_unchanged_tables_are_not_read_and_changed_files_alone_are(spark, scratch, vocabulary, monkeypatch):
    store = PanelStore(spark, scratch)
    store.refresh(rows(spark, *FIRST), *vocabulary, tables="1")
    assert store.refresh(None, None, None, None, tables="1") == []
    summed = []
    monkeypatch.setattr(store, "_sum", lambda landed, run, words, own=store._sum: (summed.append(landed.count()), own(landed, run, words)))
    assert store.refresh(rows(spark, *FIRST, ("a", 2018, 2, "PE", 50)), *vocabulary, tables="2") == [2018]
    assert summed == [1]


def test_lost_years_and_older_rules_lead_to_a_new_build(spark, scratch, vocabulary, monkeypatch):
    landed = rows(spark, *LANDED)
    store = PanelStore(spark, scratch)
    store.refresh(landed, *vocabulary, tables="1", dated=True)
    whole = found(store.panel(dt.date(2024, 1, 1)))
    lost = next(r for r in store._head() if r["version"] == dt.date(2024, 1, 1) and r["file_year"] == 2018)
    spark.createDataFrame([], store_module.STORED_SCHEMA).drop("file_year", "build").write.mode("overwrite").parquet(store._folder(lost))
    PanelStore(spark, scratch).refresh(landed, *vocabulary, tables="1", dated=True)
    assert found(store.panel(dt.date(2024, 1, 1))) == whole
    monkeypatch.setattr(store_module, "RULES", store_module.RULES + 1)
    old = {r["build"] for r in store._head()}
    store.refresh(landed, *vocabulary, tables="1", dated=True)
    assert not old & {r["build"] for r in store._head() if r["build"]} and found(store.panel(dt.date(2024, 1, 1))) == whole


def test_only_own_superseded_years_are_removed(spark, scratch, vocabulary):
    PanelStore(spark, scratch).refresh(rows(spark, *FIRST), *vocabulary)
    store = PanelStore(spark, scratch)
    for day, value in ((10, 50), (20, 60)):
        store.refresh(rows(spark, *FIRST, ("a", 2018, day, "PE", value)), *vocabulary)
    assert len(store.superseded()) == 2 and len(store.remove_superseded()) == 1
    assert found(store.panel()) == [(2018, 67.0), (2020, 1.0)]


def test_figures_are_dealt_once_and_not_summed_before(spark, capfd):
    figures = spark.range(9).selectExpr("id AS place", "id % 2 AS month", "id AS value")
    store_module._dealt(figures, 9, "place").groupBy("place", "month").sum("value").explain()
    plan = capfd.readouterr().out
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan.split("Exchange")[1]


def test_raw_rows_are_not_dealt_by_file(spark, sf001, capfd):
    jobs.current_workbook_rows(spark, sf001).explain()
    plan = capfd.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_place_lookups_are_broadcast(spark, sf001, capfd):
    jobs.add_municipal_rate(spark, sf001).explain()
    jobs.add_municipality_code(spark, sf001).explain()
    assert "SortMergeJoin" not in capfd.readouterr().out


def test_reasons_for_empty_answers(spark):
    catalog = spark.createDataFrame([("municipal", t) for t in "ABC"] + [("state", "D")], "series string, typology string")
    registry = spark.createDataFrame([("PE", "x"), ("PE", "y")], "state string, name_key string")
    panel = spark.createDataFrame(
        [(2020, "2020-01-01", "PE", "X", "A", "v"), (2020, "2020-02-01", "PE", "x", "new", "other"), (2020, "2020-01-01", "PE", "Não informado", "B", "v"),
         (2021, "2020-01-01", "PE", "x", "C", "v"), (2020, "2020-01-01", "BA", "x", "C", "v"), (2020, "2020-01-01", "PE", "x", None, "other")],
        "file_year int, date string, state string, municipality string, typology string, category string",
    ).withColumn("date", F.to_date("date"))
    got = {(r.name_key, r.year): r[3:] for r in explain_empty_answers(panel, registry, catalog, 2020, 2021).collect()}
    assert got == {
        ("x", 2020): (["A"], ["B"], ["C"], ["new"]), ("y", 2020): ([], ["B"], ["A", "C"], []),
        ("x", 2021): ([], [], ["A", "B", "C"], []), ("y", 2021): ([], [], ["A", "B", "C"], []),
    }


def test_closest_names(spark):
    catalog = spark.createDataFrame([("municipal", "Roubo de carga"), ("state", "Furto")], "series string, typology string")
    aliases = spark.createDataFrame([("municipal", "ROUBO DE CARGO")], "series string, alias string")
    registry = spark.createDataFrame([("PE", "serra"), ("PE", "terra"), ("BA", "ferra")], "state string, name_key string")
    panel = spark.createDataFrame(
        [("PE", "ferra", "v", "t"), ("PE", "ferra", "v", "t"), ("PE", "serra", "other", "Roubo de carg"), ("SP", "ferra", "other", "roubo de CARG"),
         ("PE", "nao informado", "v", "t"), ("PE", None, "v", "t"), ("PE", "", "other", None)],
        "state string, name_key string, category string, typology string",
    )
    got = {(r.kind, r.state, r.name): r[3:] for r in suggest_name_matches(panel, registry, catalog, aliases).collect()}
    assert got == {
        ("municipality", "PE", "ferra"): (2, 1, ["serra", "terra"]), ("municipality", "SP", "ferra"): (1, None, []),
        ("indicator", None, "roubo de carg"): (2, 1, ["roubo de carga", "roubo de cargo"]),
    }


def test_yearly_files_hold_a_state_each_in_published_order(spark, scratch):
    names = ["b", None, "a", 'q "x", y', "ção", "Z", ""]
    rated = spark.createDataFrame(
        [(2020 - y, s, n, "t", "c", "m", float(y), None, None) for s in ("PE", "BA") for n in names for y in (0, 1)],
        "year int, state string, municipality string, typology string, category string, measure string, value double, population_year int, rate_100k double",
    )
    got = publish_yearly_tables(spark, rated, scratch + "/csv").collect()
    order = [(n, y) for n in [*sorted(n for n in names if n is not None), None] for y in (2019, 2020)]
    for state in ("PE", "BA"):
        lines = sorted((r for r in got if r.state == state), key=lambda r: r.position)
        assert [r.position for r in lines] == list(range(1, 15)) and [(r.municipality, r.year) for r in lines] == order
    assert len({f for f in spark.read.text(scratch + "/csv").inputFiles()}) == 2


def test_exported_files_stay_small_enough_for_one_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(export, "ROWS_PER_FILE", 2)
    export.write_csv(spark.range(5).coalesce(1), scratch + "/csv")
    back = export.read_csv(spark, scratch + "/csv", "id long")
    assert len(back.inputFiles()) == 3 and sorted(r.id for r in back.collect()) == [0, 1, 2, 3, 4]


def test_rolling_years_follow_from_the_panel(spark, sf001):
    ctx = jobs.Context(spark, sf001)
    codes = {(r.state, r.name_key): r.code for r in ctx.registry().collect()}
    months = defaultdict(list)
    for r in ctx.panel(keys=True).where("state = 'PE'").collect():
        if (r.state, r.name_key) in codes:
            months[r.state, r.name_key, r.typology, r.measure, r.date.year * 12 + r.date.month].append(r.value)
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    monthly = {key: total(values) for key, values in months.items()}
    got = jobs.municipal_rolling_rates(spark, sf001).where("state = 'PE'").collect()
    assert len(got) == len(monthly) > 0
    for r in got:
        *series, month = r.state, r.name_key, r.typology, r.measure, r.date.year * 12 + r.date.month
        window = [monthly.get((*series, m)) for m in range(month - 11, month + 1)]
        assert r.value == pytest.approx(monthly[*series, month]) and r.value_12m == pytest.approx(total(window))
        assert r.months_reported == sum(v is not None for v in window) and r.municipality_code == codes[r.state, r.name_key]


def test_numbers_stand_for_texts_without_mixing_them_up(spark):
    # Made-up names; a null and an empty text, or the same texts in other columns, are different values.
    places = [("PE", "x"), ("x", "PE"), ("PE", None), (None, "PE"), ("PE", ""), (None, None)]
    rows = spark.createDataFrame([(*p, "t") for p in places] * 2, "state string, municipality string, typology string")
    named, labels = store_module._distinct(rows, ["state", "municipality"], ["typology"])
    assert sorted(map(tuple, named.collect()), key=str) == sorted(((*p, 2) for p in places), key=str)
    assert [tuple(r) for r in labels.collect()] == [("t", 12)]
    numbers = rows.select("state", "municipality", store_module._number(named, ["state", "municipality"]).alias("n")).distinct()
    assert numbers.count() == len(places) == numbers.select("n").distinct().count()


def test_workbook_rows_are_dealt_without_their_texts(spark, scratch, vocabulary, monkeypatch):
    dealt = []
    monkeypatch.setattr(store_module, "_dealt", lambda rows, *rest, own=store_module._dealt: (dealt.append(rows), own(rows, *rest))[1])
    PanelStore(spark, scratch).refresh(rows(spark, *FIRST), *vocabulary)
    assert "string" not in {kind for _, kind in dealt[0].dtypes}


def test_code_that_reads_workbook_rows_is_short_enough_to_be_compiled(spark, scratch, vocabulary, monkeypatch, capfd):
    dealt = []
    monkeypatch.setattr(store_module, "_dealt", lambda rows, *rest, own=store_module._dealt: (dealt.append(rows), own(rows, *rest))[1])
    landed = f"{scratch}/landed"
    rows(spark, *FIRST).write.parquet(landed)
    PanelStore(spark, f"{scratch}/store").refresh(spark.read.parquet(landed), *vocabulary)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        capfd.readouterr()
        dealt[0].select("*").explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capfd.readouterr().out)]
    # Java interprets methods above 8,000 bytes, which takes several times as long.
    assert sizes and max(sizes) < 8000


def test_tasks_of_larger_tables_are_not_merged(spark, capfd):
    figures = spark.range(9).selectExpr("id AS place", "id AS value")
    store_module._dealt(figures, 100 * store_module.ROWS_AT_ONCE, "place").groupBy("place").sum("value").explain()
    assert "hashpartitioning(place#" in (plan := capfd.readouterr().out) and ", 100), REPARTITION_BY_NUM" in plan

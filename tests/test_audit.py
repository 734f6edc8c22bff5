import datetime as dt

from pyspark.sql import functions as F

from crimepanel.operators import audit
from crimepanel.plans import municipal as M
from tests import fixtures as fx


def _setup(spark):
    raw = fx.workbook_2023(spark)
    fu, cat, al = fx.units(spark), fx.catalog(spark), fx.aliases(spark)
    panel = M.municipal_panel(raw, fu, cat, al)
    harmonized = M.harmonized_rows(M.current_workbook_rows(raw, fu), fu, cat, al)
    return panel, harmonized


def test_untouched_panel_reconciles(spark):
    panel, harmonized = _setup(spark)
    report = audit.audit_municipal_panel(harmonized, panel)
    assert {r["status"] for r in report.collect()} == {"equal"}


def test_injected_faults_are_found(spark):
    panel, harmonized = _setup(spark)
    dropped = panel.where(F.col("date") != dt.date(2023, 3, 1))
    shifted = dropped.withColumn(
        "value",
        F.when(F.col("municipality") == "Serra Clara", F.col("value") + 1)
        .when(F.col("municipality") == "Porto Velado", F.col("value") + 0.005)
        .otherwise(F.col("value")),
    )
    extra = panel.where(F.col("typology") == "Estupro").withColumn("municipality", F.lit("LOCALIDADE FICTÍCIA"))
    damaged = shifted.unionByName(extra)
    report = audit.audit_municipal_panel(harmonized, damaged)
    by_status = {}
    for r in report.collect():
        by_status.setdefault(r["status"], []).append(r)
    assert {r["municipality"] for r in by_status["different"]} == {"Serra Clara"}
    assert all(r["diff"] == 1.0 for r in by_status["different"])
    assert {r["date"] for r in by_status["raw_only"]} == {dt.date(2023, 3, 1)}
    assert all(r["panel_value"] == 0 and r["diff"] == r["raw_value"] for r in by_status["raw_only"])
    (added,) = by_status["panel_only"]
    assert added["municipality"] == "LOCALIDADE FICTÍCIA" and added["diff"] == -23 and added["raw_value"] == 0
    reports = audit.labelled_reports(report, report.limit(0).select("state", "date", "typology", "raw_value", "panel_value", "diff", "status"))
    summary = audit.audit_summary(reports).first()
    assert summary["different"] == len(by_status["different"]) and summary["panel_only"] == 1
    assert summary["matched"] + summary["raw_only"] + summary["panel_only"] == report.count()
    top = audit.top_discrepancies(reports).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert top[-1]["status"] == "panel_only"
    sided = audit.one_sided_groups(reports).collect()
    assert {r["status"] for r in sided} == {"raw_only", "panel_only"}


def test_null_municipality_matches_null(spark):
    raw_rows = spark.createDataFrame([(2023, "PE", None, dt.date(2023, 1, 1), "Estupro", 3.0)],
                                     "file_year INT, state STRING, municipality STRING, date DATE, typology STRING, raw_value DOUBLE")
    panel_rows = raw_rows.withColumnRenamed("raw_value", "panel_value")
    (r,) = audit.reconcile(raw_rows, panel_rows, audit.MUNICIPAL_KEYS).collect()
    assert r["status"] == "equal"


def test_municipal_rows_are_dealt_before_they_are_totalled(spark, capfd):
    schema = "file_year int, state string, municipality string, date date, typology string, value double"
    side = spark.createDataFrame([(2020, "PE", None, dt.date(2020, 1, 1), "A", 1.0)], schema)
    report = audit.audit_municipal_panel(side, side)
    report.explain()
    assert "HashAggregate" not in capfd.readouterr().out.split("Exchange")[1]
    assert [(r.municipality, r.status) for r in report.collect()] == [(None, "equal")]

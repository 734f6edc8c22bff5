"""Reconciliation of raw workbook totals against stored panels.

Both sides are re-totalled by the same key and compared in one pass: the raw
and panel rows are stacked with a side marker and grouped by key, so a null key
part (a null municipality) matches null, as grouping does.  No join, full outer or
otherwise, is needed, and a key present on one side only is just a group with
one side empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimepanel.functions.cleaning import clean_counts, month_from_name
from crimepanel.functions.text import strip_ws
from crimepanel.operators.harmonize import harmonize_classic, resolve_states

# Largest absolute gap at which two totals still count as equal.
TOLERANCE = 0.01
EQUAL, DIFFERENT, RAW_ONLY, PANEL_ONLY = "equal", "different", "raw_only", "panel_only"

MUNICIPAL_KEYS = ["file_year", "state", "municipality", "date", "typology"]
STATE_KEYS = ["state", "date", "typology"]
REPORT_KEYS = ["state", "municipality", "date", "typology"]


def reconcile(raw: DataFrame, panel: DataFrame, keys: list[str], deal_first: bool = False) -> DataFrame:
    """Compare ``raw(keys, raw_value)`` with ``panel(keys, panel_value)`` key by key.

    status: ``equal`` (both sides, gap at most 0.01), ``different``, ``raw_only``
    or ``panel_only``; the absent side shows 0.  diff: the absolute gap when both
    exist, the raw value when raw-only, minus the panel value when panel-only.
    ``deal_first`` is for sides whose rows seldom share a key: totalling them before
    the shuffle would fill each task's memory and make the rows hardly fewer.
    """
    # One value and a marker for each row: rows move between tasks as short as they can be.
    side = lambda df, value, on_panel: df.select(
        *keys, F.coalesce(F.col(value), F.lit(0.0)).cast("double").alias("value"), F.lit(on_panel).alias("on_panel")
    )
    both_sides = side(raw, "raw_value", False).unionByName(side(panel, "panel_value", True))
    of_panel = F.col("on_panel")
    total = lambda own: F.coalesce(F.sum(F.when(own, F.col("value"))), F.lit(0.0))
    g = (both_sides.repartition(*keys) if deal_first else both_sides).groupBy(*keys).agg(
        total(~of_panel).alias("raw_value"), total(of_panel).alias("panel_value"),
        F.bool_or(~of_panel).alias("on_raw"), F.bool_or(of_panel).alias("on_panel"),
    )
    gap = F.abs(F.col("raw_value") - F.col("panel_value"))
    both = F.col("on_raw") & F.col("on_panel")
    status = (
        F.when(both & (gap <= TOLERANCE), F.lit(EQUAL))
        .when(both, F.lit(DIFFERENT))
        .when(F.col("on_raw"), F.lit(RAW_ONLY))
        .otherwise(F.lit(PANEL_ONLY))
    )
    diff = F.when(both, gap).when(F.col("on_raw"), F.col("raw_value")).otherwise(-F.col("panel_value"))
    return g.select(*keys, "raw_value", "panel_value", diff.alias("diff"), status.alias("status"))


def municipal_raw_totals(harmonized_current: DataFrame) -> DataFrame:
    """Raw side: current rows with a readable state and date, values summed by the audit key, null as 0."""
    readable = harmonized_current.where(F.col("state").isNotNull() & F.col("date").isNotNull())
    return readable.select(*MUNICIPAL_KEYS, F.col("value").alias("raw_value"))


def municipal_panel_totals(panel: DataFrame) -> DataFrame:
    """Panel side: stored panel rows summed by the audit key across measures, null as 0."""
    return panel.select(*MUNICIPAL_KEYS, F.col("value").alias("panel_value"))


def audit_municipal_panel(harmonized_current: DataFrame, panel: DataFrame) -> DataFrame:
    """Reconcile raw municipal rows (rejected files included) against a stored panel."""
    out = reconcile(municipal_raw_totals(harmonized_current), municipal_panel_totals(panel), MUNICIPAL_KEYS, deal_first=True)
    return out.select(*MUNICIPAL_KEYS, "raw_value", "panel_value", "diff", "status")


UNKNOWN_PREFIX = "UNKNOWN: "


def state_raw_totals(classic_raw: DataFrame, federal_units: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw side of the state audit; unmapped labels are kept as ``UNKNOWN: <label>``."""
    rows = resolve_states(classic_raw, "uf", federal_units)
    rows = harmonize_classic(rows, catalog, aliases)
    rows = rows.select(
        "state",
        month_from_name("ano", "mes").alias("date"),
        F.coalesce(F.col("typology"), F.concat(F.lit(UNKNOWN_PREFIX), strip_ws(F.col("tipo_crime")))).alias("typology"),
        clean_counts("ocorrencias").cast("double").alias("raw_value"),
    )
    return rows.where(F.col("state").isNotNull() & F.col("date").isNotNull())


def audit_state_panel(classic_raw: DataFrame, federal_units: DataFrame, catalog: DataFrame, aliases: DataFrame,
                      state_panel: DataFrame) -> DataFrame:
    """Reconcile raw state rows (repeats each counted) against a stored state panel."""
    raw = state_raw_totals(classic_raw, federal_units, catalog, aliases)
    panel = state_panel.select(*STATE_KEYS, F.col("value").alias("panel_value"))
    return reconcile(raw, panel, STATE_KEYS)


def labelled_reports(municipal: DataFrame, state: DataFrame) -> DataFrame:
    """Both reports stacked with ``source`` and ``year`` (file year; 0 for the state series)."""
    m = municipal.select(
        F.lit("municipal").alias("source"), F.col("file_year").cast("int").alias("year"), *REPORT_KEYS,
        "raw_value", "panel_value", "diff", "status",
    )
    s = state.select(
        F.lit("state").alias("source"), F.lit(0).alias("year"), "state",
        F.lit(None).cast("string").alias("municipality"), "date", "typology",
        "raw_value", "panel_value", "diff", "status",
    )
    return m.unionByName(s)


def audit_summary(reports: DataFrame) -> DataFrame:
    """Per source and year: groups on each side, matched and one-sided keys, differing keys, gap, percent matched."""
    matched = F.col("status").isin(EQUAL, DIFFERENT)
    g = reports.groupBy("source", "year").agg(
        F.count_if(F.col("status") != PANEL_ONLY).alias("raw_groups"),
        F.count_if(F.col("status") != RAW_ONLY).alias("panel_groups"),
        F.count_if(matched).alias("matched"),
        F.count_if(F.col("status") == RAW_ONLY).alias("raw_only"),
        F.count_if(F.col("status") == PANEL_ONLY).alias("panel_only"),
        F.count_if(F.col("status") == DIFFERENT).alias("different"),
        F.coalesce(F.sum(F.when(matched, F.col("diff"))), F.lit(0.0)).alias("total_gap"),
    )
    denom = F.col("matched") + F.col("raw_only") + F.col("panel_only")
    pct = F.when(denom > 0, F.col("matched") * 100.0 / denom).otherwise(F.lit(0.0))
    return g.withColumn("pct_matched", pct.cast("double"))


def _key_order() -> list:
    return [F.col("state").asc(), F.col("municipality").asc_nulls_first(), F.col("date").asc(), F.col("typology").asc()]


def top_discrepancies(reports: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` non-equal rows with the largest diff per source and year, ranked 1..k.

    ``row_number() <= k`` lets Spark keep only the top rows of each group per
    partition before the shuffle, so a large file year costs k rows per task.
    """
    w = Window.partitionBy("source", "year").orderBy(F.col("diff").desc(), *_key_order())
    ranked = reports.where(F.col("status") != EQUAL).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "source", "year", F.col("rank").cast("int").alias("rank"), *REPORT_KEYS,
        "raw_value", "panel_value", "diff", "status",
    )


def one_sided_groups(reports: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` raw-only and panel-only keys per source and year, in key order."""
    w = Window.partitionBy("source", "year", "status").orderBy(*_key_order())
    ranked = reports.where(F.col("status").isin(RAW_ONLY, PANEL_ONLY)).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "source", "year", "status", F.col("rank").cast("int").alias("rank"), *REPORT_KEYS, "raw_value", "panel_value"
    )

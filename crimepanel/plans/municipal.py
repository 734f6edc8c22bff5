"""The municipal series: from landed workbook rows to the stored panel.

Plan shape, designed for many large yearly files:

1. One narrow scan (``source_file``, ``published_at``, ``uf``,
   ``data_referencia``) aggregates per file publication: rows, rows with an
   unreadable state and rows with an unreadable date.  Partial aggregation
   makes this a tiny table (one row per publication), which is written to the
   shared folder first, so that its known size lets every join broadcast it.
2. The workbook rows are semi-joined to the accepted current publications
   (latest per file, no bad row).  No window over a file is needed, so a file
   holding a third of all rows never lands in one task.
3. Rows are cleaned, harmonized against broadcast vocabularies and collapsed by
   the seven panel keys with a partial (map-side) then final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimepanel.functions.cleaning import clean_counts, clean_weights, pick_value, reference_month, sex_sum
from crimepanel.functions.text import strip_ws
from crimepanel.operators.cell_dictionary import build_cell_dictionary, with_label, with_state_and_date
from crimepanel.operators.dimensions import broadcast_small
from crimepanel.operators.harmonize import resolve_states
from crimepanel.session import stored_table
from crimepanel.vocabulary import PANEL_KEYS

PANEL_COLUMNS = PANEL_KEYS + ["value", "female", "male", "unspecified"]
PANEL_SCHEMA = (
    "file_year INT, date DATE, state STRING, municipality STRING, typology STRING, category STRING, "
    "measure STRING, value DOUBLE, female BIGINT, male BIGINT, unspecified BIGINT"
)


def workbook_versions(vde_raw: DataFrame, federal_units: DataFrame, cells: DataFrame | None = None,
                      checkpoint: bool = True) -> DataFrame:
    """One row per workbook publication with its quality counts.

    Columns: source_file, file_year, published_at, rows, bad_state_rows,
    bad_date_rows, is_current (latest publication of its file), rejected
    (current and holding at least one bad row).  ``cells`` is the cell
    dictionary; without it, cells are read row by row.
    """
    narrow = vde_raw.select("source_file", "file_year", "published_at", "uf", "data_referencia")
    if cells is not None:
        resolved = with_state_and_date(narrow, cells)
    else:
        resolved = resolve_states(narrow, "uf", federal_units).withColumn("date", reference_month("data_referencia"))
    per_version = resolved.groupBy("source_file", "published_at").agg(
        F.min("file_year").alias("file_year"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("state").isNull()).alias("bad_state_rows"),
        F.count_if(F.col("date").isNull()).alias("bad_date_rows"),
    )
    versions = judged_versions(per_version)
    return stored_table(versions, "versions") if checkpoint else versions


def judged_versions(per_version: DataFrame) -> DataFrame:
    """Add ``is_current`` and ``rejected`` to one row per publication."""
    latest = per_version.groupBy("source_file").agg(F.max("published_at").alias("__latest"))
    versions = per_version.join(latest, "source_file").select(
        "source_file", "file_year", "published_at", "rows", "bad_state_rows", "bad_date_rows",
        (F.col("published_at") == F.col("__latest")).alias("is_current"),
    )
    return versions.withColumn(
        "rejected", F.col("is_current") & ((F.col("bad_state_rows") > 0) | (F.col("bad_date_rows") > 0))
    )


def _pick_versions(vde_raw: DataFrame, versions: DataFrame, accepted_only: bool) -> DataFrame:
    chosen = versions.where(F.col("is_current"))
    if accepted_only:
        chosen = chosen.where(~F.col("rejected"))
    chosen = broadcast_small(chosen.select("source_file", "published_at"))
    return vde_raw.join(chosen, ["source_file", "published_at"], "left_semi")


def current_workbook_rows(vde_raw: DataFrame, federal_units: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Rows of the latest publication of every workbook file, unchanged; repeats kept."""
    versions = versions if versions is not None else workbook_versions(vde_raw, federal_units)
    return _pick_versions(vde_raw, versions, accepted_only=False).select(*vde_raw.columns)


def accepted_workbook_rows(vde_raw: DataFrame, federal_units: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Current rows of the files the panel build accepts (no unreadable state or date)."""
    versions = versions if versions is not None else workbook_versions(vde_raw, federal_units)
    return _pick_versions(vde_raw, versions, accepted_only=True).select(*vde_raw.columns)


def rejected_workbook_files(versions: DataFrame) -> DataFrame:
    """Current files the panel build rejects, with their row and bad-row counts."""
    return versions.where(F.col("rejected")).select(
        "source_file", "published_at", "rows", "bad_state_rows", "bad_date_rows"
    )


def inferred_measure() -> F.Column:
    """Measure of an unknown label, decided per row from which raw cells are present."""
    return (
        F.when(F.col("total_vitima").isNotNull(), F.lit("victims"))
        .when(F.col("total_peso").isNotNull(), F.lit("kg"))
        .otherwise(F.lit("occurrences"))
    )


def harmonized_rows(rows: DataFrame, federal_units: DataFrame, catalog: DataFrame, aliases: DataFrame,
                    cells: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Workbook rows with state, month, indicator, measure and the row's value.

    Output columns: file_year, date, state, municipality, typology, category,
    measure, known, evento, value, female, male, unspecified.  State or date is
    null where the cell is unreadable; callers decide whether to reject or skip.
    Raw columns named in ``keep`` come last, unchanged.

    State, date and label cells are looked up in the cell dictionary (built
    here when not given).  Value cells are cleaned in one projection and
    combined in the next, so each is parsed once and generated code stays small.
    """
    if cells is None:
        cells = build_cell_dictionary(rows, federal_units, catalog, aliases)
    labelled = with_label(with_state_and_date(rows, cells), cells)
    cleaned = labelled.select(
        F.col("file_year").cast("int").alias("file_year"),
        "date",
        "state",
        strip_ws(F.col("municipio")).alias("municipality"),
        F.coalesce(F.col("typology"), strip_ws(F.col("evento"))).alias("typology"),
        "category",
        F.coalesce(F.col("measure"), inferred_measure()).alias("measure"),
        "known",
        "evento",
        clean_counts("total_vitima").alias("__victims"),
        clean_counts("total").alias("__total"),
        clean_weights("total_peso").alias("__kg"),
        clean_counts("feminino").alias("female"),
        clean_counts("masculino").alias("male"),
        clean_counts("nao_informado").alias("unspecified"),
        *keep,
    )
    by_sex = sex_sum(F.col("female"), F.col("male"), F.col("unspecified"))
    value = pick_value(F.col("measure"), F.col("__victims"), F.col("__total"), F.col("__kg"), by_sex)
    return cleaned.select(
        "file_year", "date", "state", "municipality", "typology", "category", "measure", "known", "evento",
        value.alias("value"), "female", "male", "unspecified", *keep,
    )


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Sum value and sex counts by the seven panel keys, skipping nulls.

    Repeated rows and breakdowns by weapon, age band or agent merge into one
    row; a group whose values are all null stays null.
    """
    return rows.groupBy(*PANEL_KEYS).agg(
        F.sum("value").alias("value"),
        F.sum("female").alias("female"),
        F.sum("male").alias("male"),
        F.sum("unspecified").alias("unspecified"),
    )


def municipal_panel(
    vde_raw: DataFrame,
    federal_units: DataFrame,
    catalog: DataFrame,
    aliases: DataFrame,
    versions: DataFrame | None = None,
    cells: DataFrame | None = None,
) -> DataFrame:
    """The harmonized place × month × indicator panel of the current, accepted files (lazy)."""
    cells = cells if cells is not None else build_cell_dictionary(vde_raw, federal_units, catalog, aliases)
    versions = versions if versions is not None else workbook_versions(vde_raw, federal_units, cells)
    accepted = accepted_workbook_rows(vde_raw, federal_units, versions)
    panel = collapse_duplicates(harmonized_rows(accepted, federal_units, catalog, aliases, cells))
    return panel.select(
        "file_year", "date", "state", "municipality", "typology", "category", "measure",
        F.col("value").cast("double").alias("value"),
        F.col("female").cast("bigint").alias("female"),
        F.col("male").cast("bigint").alias("male"),
        F.col("unspecified").cast("bigint").alias("unspecified"),
    )


def panel_manifest(versions: DataFrame, panel: DataFrame) -> DataFrame:
    """Per file year present in the workbook rows: files, last current publication, raw rows, rejected files and panel rows.

    A file belongs to every year it was ever published for; its current publication
    counts in each of them, its rows only in the year they are in now.
    """
    year = F.col("file_year").cast("int").alias("file_year")
    current = versions.where("is_current").select("source_file", F.col("published_at").alias("now"), "rejected")
    years = versions.select(year, "source_file").distinct().join(current, "source_file").groupBy("file_year").agg(
        F.count("*").alias("files"), F.max("now").alias("last_published_at"), F.count_if("rejected").alias("rejected_files")
    )
    raw = versions.where("is_current").groupBy(year).agg(F.sum("rows").alias("raw_rows"))
    rows = panel.groupBy("file_year").agg(F.count(F.lit(1)).alias("panel_rows"))
    return years.join(raw, "file_year", "left").join(rows, "file_year", "left").select(
        "file_year", "files", "last_published_at", F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        "rejected_files", F.coalesce("panel_rows", F.lit(0)).cast("bigint").alias("panel_rows"),
    )


def sort_panel(panel: DataFrame) -> DataFrame:
    """The panel in published order: state, municipality, typology, date."""
    return panel.orderBy("state", "municipality", "typology", "date")

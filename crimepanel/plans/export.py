"""CSV export of a panel that reads back to the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimepanel.plans.municipal import PANEL_SCHEMA

_CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "quoteAll": "false",
    "escapeQuotes": "true",
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Rows of one exported file: text that may hold line breaks can't be split, so a task reads a file as a whole.
ROWS_PER_FILE = 1_000_000
#: Stands for quoted empty text while files are read, as Spark would take it for null; a private-use character.
_EMPTY = "\ue000"


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files: dates as yyyy-mm-dd, null as an empty field, text quoted when needed."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files of :func:`write_csv` back: an empty field is null, a quoted empty one is empty text."""
    rows = spark.read.options(**_CSV_OPTIONS, emptyValue=_EMPTY).schema(schema).csv(path)
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    return rows.withColumns({t: F.when(F.col(t) == _EMPTY, "").otherwise(F.col(t)) for t in texts})


def export_panel_csv(spark: SparkSession, panel: DataFrame, path: str) -> DataFrame:
    """Write the panel as CSV under ``path`` and return the files read back with the panel schema."""
    write_csv(panel, path)
    return read_csv(spark, path, PANEL_SCHEMA)


def publish_yearly_tables(spark: SparkSession, rated: DataFrame, path: str) -> DataFrame:
    """Write yearly figures as one headed CSV file per state, and return the files' lines with their ``position``.

    Lines are in published order: municipality (null last), typology, category,
    measure and year.  A state's file is the work of one task, which sorts on disk.
    """
    order = [F.col("municipality").asc_nulls_last(), "typology", "category", "measure", "year"]
    columns = [c for c in rated.columns if c != "state"]
    (
        # The state names the folder and is a column of the file as well.
        rated.withColumn("of", F.col("state")).repartition("of").sortWithinPartitions("of", *order)
        .select("of", "state", *columns).write.options(**_CSV_OPTIONS, emptyValue='""').partitionBy("of").csv(path)
    )
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rated.select("state", *columns).dtypes)
    lines = read_csv(spark, path, schema + ", of string").withColumns({
        "at": F.col("_metadata.file_block_start"), "line": F.monotonically_increasing_id()
    })
    place = F.row_number().over(Window.partitionBy("of").orderBy("at", "line"))
    return lines.select("state", place.cast("long").alias("position"), *columns)

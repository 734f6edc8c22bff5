"""A lasting store of municipal panels that sessions share.

Workbooks are summed once per publication, by the keys of the panel.  A panel is the
sum of the publications that are current, so a republished file costs its own rows
and the years it belongs to; all else is kept.  Under the store's folder lie

* ``sums/file_year=/run=``: each publication's figures, bad rows counted among them,
* ``panel/file_year=/build=``: finished years, never changed once written,
* ``summaries/file_year=/build=``: small sums of each of these years, which reports read,
* ``publications/<commit>``: which publications are known and how many rows are bad,
* ``heads``: one small file for each commit, which names the years of every panel.

The file in ``heads`` is written last.  Readers take the newest one, so they see a
refresh as a whole or not at all, and a refresh that stops early leaves no trace in
what they read.  ``panel()`` is the panel as of now; with dates kept, ``panel(date)``
is the one that stood at the end of that day.
"""

from __future__ import annotations

import datetime as dt
import uuid
from itertools import count

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from crimepanel.functions.text import normalize_key
from crimepanel.operators.cell_dictionary import build_cell_dictionary
from crimepanel.operators.dimensions import broadcast_small
from crimepanel.operators.quality import SUMMARY_SCHEMA, summarise
from crimepanel.plans import municipal as M
from crimepanel.plans.revisions import figure_history
from crimepanel.session import remove_folder, stored_table
from crimepanel.vocabulary import PANEL_KEYS

#: To be raised whenever workbook rows are read in another way; older stores are then built anew.
RULES = 3
PUBLICATION = ["source_file", "published_at", "file_year"]
#: Texts of workbook rows that repeat: what a figure is about and who published it, and the place.
SERIES, PLACE = ["source_file", "published_at", "typology", "category", "measure"], ["state", "municipality"]
PART_SCHEMA = "source_file string, published_at timestamp, file_year int, run string, rows long, bad_state_rows long, bad_date_rows long"
SUMS_SCHEMA = (
    f"source_file string, published_at timestamp, {M.PANEL_SCHEMA.replace('file_year INT, ', '')}, name_key string, "
    "rows long, file_year int, run string"
)
STORED_SCHEMA = f"{M.PANEL_SCHEMA.replace('file_year INT, ', '')}, name_key string, file_year int, build string"
HEAD_SCHEMA = (
    "number long, commit string, rules int, vocabulary string, tables string, dated boolean, "
    "version date, file_year int, digest string, build string, rows long"
)
#: Rows that one task sums and sorts, which take about 200 MB of its memory.
ROWS_AT_ONCE = 500_000
#: New publications up to this number are also named in the scan, which then skips the files of others.
NAMED = 200


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A number that changes when any file under ``paths`` is added, removed or replaced; reads no file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    listed = files.select(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)").alias("file"))
    return str(listed.agg(F.sum("file")).first()[0])


def _digest(columns: list[Column | str]) -> Column:
    """A text that depends on all rows of a group, but not on their order."""
    return F.concat_ws("-", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("string"))


def _dealt(rows: DataFrame, count: int, *columns: str) -> DataFrame:
    """``rows`` dealt to tasks by ``columns``, so that sums by these and more columns move no row again.

    Hardly any two rows of a workbook share a key.  Summing them before they are dealt
    would fill the memory of each task and make the rows no fewer.  Dealt rows are short,
    but not what they are summed to: Spark, which merges tasks by the size of what they
    read, would give each too many.  So larger tables get a fixed number of tasks.
    """
    if count <= ROWS_AT_ONCE:
        return rows.repartition(*columns)
    return rows.repartition(max(-(-count // ROWS_AT_ONCE), rows.sparkSession.sparkContext.defaultParallelism), *columns)


def _distinct(rows: DataFrame, *parts: list[str]) -> list[DataFrame]:
    """For each of the ``parts``, which are lists of columns, its distinct values and in how many ``rows`` they stand."""
    columns = [c for part in parts for c in part]
    values = stored_table(rows.groupingSets(parts, *columns).agg(F.grouping_id().alias("of"), F.count("*").alias("rows")), "values")
    # The bits of grouping_id are set for columns of other parts.
    ids = [sum(1 << i for i, c in enumerate(reversed(columns)) if c not in part) for part in parts]
    return [values.where(F.col("of") == id).select(*part, "rows") for id, part in zip(ids, parts)]


def _number(values: DataFrame, columns: list[str]) -> Column:
    """A number that differs for any two of the distinct ``values``.

    Few texts stand in very many rows.  Rows that carry a number instead take half the
    room or less while they are dealt and summed.
    """
    for seed in count():
        number = F.xxhash64(F.lit(seed), *columns, *(F.col(c).isNull() for c in columns))
        if values.groupBy(number).count().where("count > 1").isEmpty():
            return number


class PanelStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._made: list[str] = []

    # Reading

    def _head(self) -> list[Row]:
        """The newest commit: a row for each year of each panel."""
        heads = self._read("heads", HEAD_SCHEMA)
        if heads is None:
            return []
        newest = heads.agg(F.max(F.struct("number", "commit")).alias("at")).first()["at"]
        return heads.where((F.col("number") == newest["number"]) & (F.col("commit") == newest["commit"])).collect() if newest else []

    def _read(self, name: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def panel(self, version: dt.date | None = None, keys: bool = False) -> DataFrame:
        """The current panel, or the one that stood at the end of ``version``.

        ``keys`` adds ``name_key``, the folded municipality by which places are looked up.
        """
        head = self._head()
        if version is not None and version not in {r["version"] for r in head}:
            raise ValueError(f"no panel of {version}; kept are {sorted({r['version'] for r in head if r['version']})}")
        folders = [self._folder(r) for r in head if r["version"] == version and r["build"]]
        columns = M.PANEL_COLUMNS + ["name_key"] * keys
        if not folders:
            return self.spark.createDataFrame([], STORED_SCHEMA).select(*columns)
        return self._years(folders).select(*columns)

    def _years(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(STORED_SCHEMA).option("basePath", f"{self.path}/panel").parquet(*folders)

    def _folder(self, year: Row, kind: str = "panel") -> str:
        return f"{self.path}/{kind}/file_year={year['file_year']}/build={year['build']}"

    def summary(self) -> DataFrame:
        """Small sums of the current panel (:func:`crimepanel.operators.quality.summarise`), stored with its years."""
        folders = [self._folder(r, "summaries") for r in self._head() if r["version"] is None and r["build"]]
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], SUMMARY_SCHEMA)

    def versions(self) -> list[dt.date]:
        """The days whose panels are kept."""
        return sorted({r["version"] for r in self._head() if r["version"]})

    def version_totals(self) -> DataFrame:
        """Yearly state totals of the panel of each day that is kept, by indicator and measure.

        A stored year that several days share is summed once.
        """
        years = [(r["version"], r["file_year"], r["build"], self._folder(r)) for r in self._head() if r["version"] and r["build"]]
        if not years:
            return self.spark.createDataFrame([], "version date, year int, state string, typology string, measure string, value double")
        keys = [F.year("date").cast("int").alias("year"), "state", "typology", "measure"]
        sums = self._years(sorted({y[-1] for y in years})).groupBy("file_year", "build", *keys).agg(F.sum("value").alias("value"))
        days = self.spark.createDataFrame([y[:3] for y in years], "version date, file_year int, build string")
        return sums.join(F.broadcast(days), ["file_year", "build"]).groupBy("version", "year", "state", "typology", "measure").agg(
            F.sum("value").alias("value")
        )

    def history(self) -> DataFrame:
        """Every value that a figure has had in the panels of the days that are kept, with the days on which it stood.

        ``valid_from`` is its first day and ``valid_to`` the day that ended it, null for figures that still stand.
        """
        head = [r for r in self._head() if r["version"]]
        days = sorted({r["version"] for r in head})
        ends = dict(zip(days, [*days[1:], None]))
        editions: dict[int, list[list]] = {}
        for r in sorted((r for r in head if r["build"]), key=lambda r: r["version"]):
            past = editions.setdefault(r["file_year"], [])
            if past and past[-1][1] == r["build"] and past[-1][3] == r["version"]:
                past[-1][3] = ends[r["version"]]
            else:
                past.append([r["file_year"], r["build"], r["version"], ends[r["version"]]])
        rows = [tuple(e) for past in editions.values() for e in past]
        folders = sorted({self._folder(r) for r in head if r["build"]})
        years = self._years(folders) if folders else self.spark.createDataFrame([], STORED_SCHEMA)
        return figure_history(years, self.spark.createDataFrame(rows, "file_year int, build string, valid_from date, valid_to date"))

    def publications(self) -> DataFrame:
        """Every known publication with its rows, bad rows, whether it is current and whether it is refused."""
        head = self._head()
        return M.judged_versions(self._parts(head).groupBy("source_file", "published_at").agg(
            F.min("file_year").alias("file_year"), *(F.sum(c).alias(c) for c in ("rows", "bad_state_rows", "bad_date_rows"))
        ))

    def _parts(self, head: list[Row]) -> DataFrame:
        if not head:
            return self.spark.createDataFrame([], PART_SCHEMA)
        return self._read(f"publications/{head[0]['commit']}", PART_SCHEMA)

    # Writing

    def refresh(self, vde_raw: DataFrame, federal_units: DataFrame, catalog: DataFrame, aliases: DataFrame,
                tables: str | None = None, dated: bool = False) -> list[int]:
        """Bring the store in line with all landed workbook rows; return the file years whose current files changed.

        ``tables`` is the state of the files behind the tables (:func:`files_state`).
        While it stays the same, nothing is read.  ``dated`` also keeps the panel of every
        day with a publication, and builds stored years anew that can't be read.
        """
        head = self._head()
        usable = bool(head) and head[0]["rules"] == RULES
        if usable and tables and head[0]["tables"] == tables and (not dated or head[0]["dated"] and self._lost(head) == []):
            return []
        vocabulary = self._vocabulary_state(federal_units, catalog, aliases)
        usable = usable and head[0]["vocabulary"] == vocabulary
        known = self._parts(head if usable else [])
        year = F.col("file_year").cast("int").alias("file_year")
        landed = stored_table(vde_raw.groupBy("source_file", "published_at", year).agg(F.count("*").alias("landed")), "landed")
        kept = known.groupBy(*PUBLICATION).agg(F.sum("rows").alias("landed")).join(landed, [*PUBLICATION, "landed"], "left_semi")
        new = stored_table(landed.join(kept, PUBLICATION, "left_anti"), "new")
        named = [r["source_file"] for r in new.select("source_file").distinct().limit(NAMED + 1).collect()]
        rows = vde_raw.where(F.col("source_file").isin(named)) if len(named) <= NAMED else vde_raw
        rows = rows.join(broadcast_small(new), PUBLICATION, "left_semi") if named else None
        return self._commit(
            head, known.join(kept, PUBLICATION, "left_semi"), rows, uuid.uuid4().hex[:12], (federal_units, catalog, aliases),
            vocabulary, tables, dated or bool(head) and head[0]["dated"],
        )

    def add(self, rows: DataFrame, run: str, federal_units: DataFrame, catalog: DataFrame, aliases: DataFrame) -> list[int]:
        """Add workbook rows that landed together; return the file years whose current files changed.

        A publication may arrive in several runs.  A run that is repeated under its name replaces itself.
        """
        head = self._head()
        known = self._parts(head).where(F.col("run") != run)
        return self._commit(head, known, rows, run, (federal_units, catalog, aliases), head[0]["vocabulary"] if head else None, None, False)

    def _vocabulary_state(self, *tables: DataFrame) -> str:
        rows = None
        for number, table in enumerate(tables):
            part = table.select(F.lit(number).alias("of"), F.to_json(F.struct(*sorted(table.columns))).alias("row"))
            rows = part if rows is None else rows.unionByName(part)
        return rows.agg(_digest(["of", "row"])).first()[0]

    def _lost(self, head: list[Row]) -> list[str]:
        """Builds of a commit that can't be read as they were written."""
        lost = []
        for build, folder, rows in {(r["build"], self._folder(r), r["rows"]) for r in head if r["build"]}:
            try:
                found = self._years([folder]).agg(F.count("*"), F.count("date")).first()
            except PySparkException:
                found = None
            if found != (rows, rows):
                lost.append(build)
        return lost

    def _commit(self, head: list[Row], known: DataFrame, rows: DataFrame | None, run: str, vocabulary: tuple[DataFrame, ...],
                vocabulary_state: str | None, tables: str | None, dated: bool) -> list[int]:
        commit = uuid.uuid4().hex[:12]
        parts = known
        if rows is not None:
            self._sum(rows, run, vocabulary)
            parts = known.unionByName(self._counted(run))
        parts.coalesce(1).write.parquet(f"{self.path}/publications/{commit}")
        parts = self._read(f"publications/{commit}", PART_SCHEMA)
        changed = _changed_years(self._parts(head), parts)

        members = stored_table(_members(parts, dated), "members")
        wanted = members.where("accepted").groupBy("version", "file_year").agg(_digest(["source_file", "published_at", "run"]).alias("digest")).collect()
        lost = self._lost(head) if dated else []
        same_rules = bool(head) and head[0]["rules"] == RULES
        done = {(r["file_year"], r["digest"]): (r["build"], r["rows"]) for r in head if same_rules and r["build"] and r["build"] not in lost}
        missing = sorted({(r["file_year"], r["digest"], r["version"]) for r in wanted if (r["file_year"], r["digest"]) not in done}, key=str)
        done |= self._build({(year, digest): version for year, digest, version in missing}, members, commit)

        number = 1 + (head[0]["number"] if head else 0)
        base = number, commit, RULES, vocabulary_state, tables, dated
        years = [(*base, r["version"], r["file_year"], r["digest"], *done[r["file_year"], r["digest"]]) for r in wanted]
        # Days on which no file was fit for use have an empty panel, as has a store without any.
        empty = {r["version"] for r in members.select("version").distinct().collect()} | {None}
        years += [(*base, version, None, None, None, None) for version in empty - {r["version"] for r in wanted}]
        self.spark.createDataFrame(years, HEAD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/heads")
        return changed

    def _sum(self, rows: DataFrame, run: str, vocabulary: tuple[DataFrame, ...]) -> None:
        """Store the figures of each publication among ``rows``; unreadable states and dates stay null."""
        cells = build_cell_dictionary(rows, *vocabulary)
        harmonized = M.harmonized_rows(rows, *vocabulary, cells, keep=("source_file", "published_at")).drop("known", "evento")
        series, places = _distinct(harmonized, SERIES, PLACE)
        landed = series.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        numbers = {"series": _number(series, SERIES), "place": _number(places, PLACE)}
        short = harmonized.withColumns(numbers).drop(*SERIES, *PLACE)
        summed = _dealt(short, landed, "file_year", "place").groupBy("file_year", "date", "series", "place").agg(
            F.sum("value").cast("double").alias("value"), *(F.sum(c).cast("long").alias(c) for c in ("female", "male", "unspecified")),
            F.count("*").alias("rows"),
        )
        series = series.select(numbers["series"].alias("series"), *SERIES)
        places = places.select(numbers["place"].alias("place"), *PLACE, normalize_key("municipality").alias("name_key"))
        sums = summed.join(broadcast_small(series), "series").join(broadcast_small(places), "place").drop("series", "place")
        (
            # In order of place, so that a query for one place skips most of a file.
            sums.withColumn("run", F.lit(run))
            .sortWithinPartitions("file_year", "run", "source_file", "published_at", "state", "name_key").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("file_year", "run").parquet(f"{self.path}/sums")
        )

    def _counted(self, run: str) -> DataFrame:
        bad = lambda c: F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("rows"))), F.lit(0))
        return self._read("sums", SUMS_SCHEMA).where(F.col("run") == run).groupBy(*PUBLICATION, "run").agg(
            F.sum("rows").alias("rows"), bad("state").alias("bad_state_rows"), bad("date").alias("bad_date_rows")
        )

    def _build(self, missing: dict[tuple[int, str], dt.date | None], members: DataFrame, commit: str) -> dict:
        """Sum and store the missing years; each is that of one of the panels it belongs to."""
        if not missing:
            return {}
        plan = self.spark.createDataFrame(
            [(version, year, f"{digest}-{commit}") for (year, digest), version in missing.items()], "version date, file_year int, build string"
        )
        chosen = stored_table(members.where("accepted").join(
            F.broadcast(plan), members["version"].eqNullSafe(plan["version"]) & (members["file_year"] == plan["file_year"])
        ).select(members["file_year"], "source_file", "published_at", "run", "rows", "build"), "chosen")
        parts = chosen.groupBy("file_year", "build").agg(F.count("*").alias("parts"), F.sum("rows").alias("rows"), F.collect_set("run").alias("runs")).collect()
        # Sums that a stream stored under older rules lack the folded name.
        sums = self._read("sums", SUMS_SCHEMA).withColumn("name_key", F.coalesce("name_key", normalize_key("municipality")))
        several = [p for p in parts if p["parts"] > 1]
        for year in (p for p in parts if p["parts"] == 1):
            # One publication that landed at once is the year: its sums are in order and only copied.
            own = sums.where((F.col("file_year") == year["file_year"]) & (F.col("run") == year["runs"][0]))
            publication = chosen.where((F.col("file_year") == year["file_year"]) & (F.col("build") == year["build"]))
            own.join(F.broadcast(publication), ["source_file", "published_at"], "left_semi").select(
                *(c for c in M.PANEL_COLUMNS if c != "file_year"), "name_key"
            ).write.parquet(self._folder(year))
        if several:
            runs = sorted({run for p in several for run in p["runs"]})
            many = broadcast_small(chosen.drop("rows").where(F.col("build").isin([p["build"] for p in several])))
            rows = sums.drop("rows").where(F.col("run").isin(runs) & F.col("file_year").isin([p["file_year"] for p in several])).join(many, [*PUBLICATION, "run"])
            (
                _dealt(rows, sum(p["rows"] for p in several), "build", "file_year", "state", "municipality")
                .groupBy("build", *PANEL_KEYS, "name_key").agg(
                    F.sum("value").alias("value"), *(F.sum(c).alias(c) for c in ("female", "male", "unspecified"))
                ).sortWithinPartitions("file_year", "build", "state", "name_key").write.mode("append")
                .partitionBy("file_year", "build").parquet(f"{self.path}/panel")
            )
        folders = {(year, digest): f"{self.path}/panel/file_year={year}/build={digest}-{commit}" for year, digest in missing}
        self._made += folders.values()
        summarise(self._years(list(folders.values())), "file_year", "build").write.mode("append").partitionBy("file_year", "build").parquet(
            f"{self.path}/summaries"
        )
        sizes = self._read("summaries", f"{SUMMARY_SCHEMA}, file_year int, build string").where(
            F.col("build").isin([f"{digest}-{commit}" for _, digest in missing]) & ~F.col("of_place")
        ).groupBy("file_year", "build").agg(F.sum("rows").alias("rows"))
        rows = {(r["file_year"], r["build"]): r["rows"] for r in sizes.collect()}
        return {key: (f"{key[1]}-{commit}", rows[key[0], f"{key[1]}-{commit}"]) for key in missing}

    def remove_superseded(self) -> list[str]:
        """Delete the years that this object stored and that the newest commit doesn't use any more.

        Data frames that still read them fail afterwards.  Years stored by other runs stay:
        :meth:`superseded` lists them for whoever looks after the folder.
        """
        old = [folder for folder in self._made if folder in set(self.superseded())]
        for folder in old:
            remove_folder(self.spark, folder)
            remove_folder(self.spark, folder.replace(f"{self.path}/panel/", f"{self.path}/summaries/", 1))
            self._made.remove(folder)
        return old

    def superseded(self) -> list[str]:
        """Folders of stored years that no panel of the newest commit uses."""
        used = {self._folder(r) for r in self._head() if r["build"]}
        heads = self._read("heads", HEAD_SCHEMA)
        known = heads.where("build is not null").select("file_year", "build").distinct().collect() if heads is not None else []
        return sorted({self._folder(r) for r in known} - used)


def _members(parts: DataFrame, dated: bool) -> DataFrame:
    """Which publications make up the current panel (``version`` null) and, if ``dated``, that of each day.

    A publication counts from its day on until its file is published again on a later one;
    it is ``accepted`` if none of its rows is bad.  These are lists of files, not of rows.
    """
    zone = F.current_timezone()
    day = lambda c: F.to_date(F.to_utc_timestamp(c, zone))
    files = parts.groupBy("source_file", "published_at").agg(
        (F.sum(F.col("bad_state_rows") + F.col("bad_date_rows")) == 0).alias("accepted")
    ).withColumn("next", F.lead("published_at").over(Window.partitionBy("source_file").orderBy("published_at")))
    chosen = files.where("next is null").select(F.lit(None).cast("date").alias("version"), "source_file", "published_at", "accepted")
    if dated:
        days = files.select(day("published_at").alias("version")).distinct()
        spans = files.select("source_file", "published_at", "accepted", day("published_at").alias("first"), day("next").alias("end"))
        chosen = chosen.unionByName(spans.join(
            days, (F.col("first") <= F.col("version")) & (F.col("end").isNull() | (F.col("version") < F.col("end")))
        ).select("version", "source_file", "published_at", "accepted"))
    return chosen.join(parts.select(*PUBLICATION, "run", "rows"), ["source_file", "published_at"])


def _changed_years(old: DataFrame, new: DataFrame) -> list[int]:
    """File years whose current publications, or the rows of these, differ."""

    def current(parts: DataFrame) -> DataFrame:
        latest = F.max("published_at").over(Window.partitionBy("source_file"))
        rows = parts.groupBy(*PUBLICATION).agg(F.sum("rows").alias("rows"))
        return rows.withColumn("latest", latest).where("published_at = latest").drop("latest")

    old, new = current(old), current(new)
    differing = old.exceptAll(new).unionByName(new.exceptAll(old)).select("file_year").distinct()
    return sorted(r["file_year"] for r in differing.collect())


def build_municipal_panel(
    spark: SparkSession, vde_raw: DataFrame, federal_units: DataFrame, catalog: DataFrame, aliases: DataFrame, path: str
) -> DataFrame:
    """Build the panel in the store at ``path``, new or not, and return it as stored."""
    store = PanelStore(spark, path)
    store.refresh(vde_raw, federal_units, catalog, aliases)
    return store.panel()

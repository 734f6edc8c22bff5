"""The landing zone: file verdicts and listing.

Landed files are described by a listing table (path, size, modification time and
the first bytes).  Population responses are also present as a table of bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimepanel.operators.dimensions import broadcast_small
from crimepanel.operators.ranking import global_rank

# Smallest plausible size of a landed workbook and of a population response.
MIN_WORKBOOK_BYTES = 1024
MIN_POPULATION_BYTES = 64
# Reasons, in the order the rules apply.
PARTIAL, TOO_SMALL, NOT_ZIP, BAD_JSON = "partial", "too_small", "not_zip", "bad_json"
# A zip archive (every .xlsx) starts with the bytes "PK".
ZIP_MAGIC_HEX = "504B"


def population_body_ok(body: F.Column) -> F.Column:
    """A population response body that holds place codes and is not cut short."""
    return body.contains('"D1C"') & body.rlike(r"\]\s*$")


def population_body_verdicts(sidra_files: DataFrame) -> DataFrame:
    """``(path, body_ok)`` for every population response."""
    return sidra_files.select("path", population_body_ok(F.col("body")).alias("body_ok"))


def validate_landed_files(landed_files: DataFrame, sidra_files: DataFrame) -> DataFrame:
    """``(path, ok, reason)`` for every landed file; the first failing rule gives the reason."""
    return landed_file_verdicts(landed_files, sidra_files).select("path", "ok", "reason")


def landed_file_verdicts(landed_files: DataFrame, sidra_files: DataFrame) -> DataFrame:
    """``(path, ok, reason, modified_at)`` for every landed file; works on a stream of listing rows too.

    Rules: a ``.part`` path is partial; a file below 64 bytes (population
    responses) or 1,024 bytes (anything else) is too small; an ``.xlsx`` not
    starting with ``PK`` is not a zip; a population response without
    ``"D1C"`` or not ending with ``]`` is bad JSON.
    """
    bodies = broadcast_small(population_body_verdicts(sidra_files).withColumn("is_population", F.lit(True)))
    j = landed_files.join(bodies, "path", "left")
    is_pop = F.coalesce(F.col("is_population"), F.lit(False))
    min_size = F.when(is_pop, F.lit(MIN_POPULATION_BYTES)).otherwise(F.lit(MIN_WORKBOOK_BYTES))
    reason = (
        F.when(F.col("path").endswith(".part"), F.lit(PARTIAL))
        .when(F.col("size_bytes") < min_size, F.lit(TOO_SMALL))
        .when(F.col("path").endswith(".xlsx") & ~F.hex("head").startswith(ZIP_MAGIC_HEX), F.lit(NOT_ZIP))
        .when(is_pop & ~F.col("body_ok"), F.lit(BAD_JSON))
    )
    return j.select("path", reason.isNull().alias("ok"), reason.alias("reason"), "modified_at")


def valid_population_paths(landed_files: DataFrame, sidra_files: DataFrame) -> DataFrame:
    """``(path)`` of population responses usable by other jobs.

    A response listed in the landing zone is valid when its verdict is ok;
    one absent from the listing is judged by its body alone.
    """
    verdicts = validate_landed_files(landed_files, sidra_files).select("path", "ok")
    bodies = population_body_verdicts(sidra_files)
    j = bodies.join(broadcast_small(verdicts), "path", "left")
    valid = F.coalesce(F.col("ok"), F.col("body_ok"))
    return j.where(valid).select("path")


def inventory_landed_files(landed_files: DataFrame) -> DataFrame:
    """``(file, mb, rank)``: every landed file, partial ones included, largest first.

    ``mb`` is the size in mebibytes rounded half to even to two decimals; ties in
    size are ranked by path.
    """
    base = landed_files.select(
        F.col("path").alias("file"),
        F.bround(F.col("size_bytes") / F.lit(1048576.0), 2).alias("mb"),
        "size_bytes",
    )
    ranked = global_rank(base, [F.col("size_bytes").desc(), F.col("file").asc()])
    return ranked.select("file", "mb", "rank").orderBy("rank")

"""Reading the landed tables of a folder.

Each input is one Parquet table named after what it holds (``vde_raw``,
``classic_raw``, ``sidra_files``, ``mesh_features``, ``landed_files``,
``federal_units``, ``indicator_catalog``, ``indicator_aliases``).  Reads are
lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crimepanel.functions.layout import conform_municipal_layout, conform_state_layout


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Landed:
    """The landed tables of one folder, read lazily on first use."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    @property
    def vde_raw(self) -> DataFrame:
        """Municipal workbook rows under their folded headers, absent value columns as nulls."""
        return conform_municipal_layout(self.table("vde_raw"))

    @property
    def classic_raw(self) -> DataFrame:
        """State workbook rows under their folded headers."""
        return conform_state_layout(self.table("classic_raw"))

    @property
    def sidra_files(self) -> DataFrame:
        return self.table("sidra_files")

    @property
    def mesh_features(self) -> DataFrame:
        return self.table("mesh_features")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def federal_units(self) -> DataFrame:
        return self.table("federal_units")

    @property
    def indicator_catalog(self) -> DataFrame:
        return self.table("indicator_catalog")

    @property
    def indicator_aliases(self) -> DataFrame:
        return self.table("indicator_aliases")

"""Boundary features: one GeoJSON geometry per area code.

Geometry stays GeoJSON text; nothing spatial is computed.  A boundary file in
which any feature lacks its area code is reported and left out whole, because
its features cannot be attached to places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimepanel.operators.dimensions import broadcast_small


def boundary_files_lacking_codarea(mesh_features: DataFrame) -> DataFrame:
    """``(source_file, level, features, features_without_codarea)`` of files to leave out."""
    per_file = mesh_features.groupBy("source_file").agg(
        F.min("level").alias("level"),
        F.count(F.lit(1)).alias("features"),
        F.count_if(F.col("codarea").isNull()).alias("features_without_codarea"),
    )
    return per_file.where(F.col("features_without_codarea") > 0)


def load_boundaries(mesh_features: DataFrame) -> DataFrame:
    """``(level, codarea, geometry_type, geometry)`` of every usable feature.

    ``geometry_type`` is the GeoJSON ``type`` (Polygon and MultiPolygon are both kept).
    """
    bad = broadcast_small(boundary_files_lacking_codarea(mesh_features).select("source_file"))
    usable = mesh_features.join(bad, "source_file", "left_anti")
    return usable.select(
        "level", "codarea", F.get_json_object("geometry", "$.type").alias("geometry_type"), "geometry"
    )

"""Map exports: GeoJSON features, per-track collections, paths and map centres.

Every aggregate here runs on thinned tracks, which hold at most ``max_points``
(at most 10,000) points per track, so collecting a track into one array is
bounded by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geojson import collection_json, feature_json, ordered_features


def point_features(points: DataFrame, keys: list[str]) -> DataFrame:
    """One GeoJSON Point feature (JSON text) per point, keyed by ``keys``."""
    return points.select(*keys, feature_json().alias("feature"))


def collections(points: DataFrame, key: str, all_keys: DataFrame | None = None) -> DataFrame:
    """One FeatureCollection per ``key`` with features in ``idx`` order.

    With ``all_keys`` every key listed there gets a collection, empty when it
    has no points.
    """
    grouped = points.groupBy(key).agg(ordered_features().alias("_f"))
    if all_keys is not None:
        grouped = all_keys.select(key).join(grouped, key, "left")
    empty = F.array().cast(grouped.schema["_f"].dataType)
    return grouped.select(key, collection_json(F.coalesce(F.col("_f"), empty)).alias("geojson"))


def track_paths(points: DataFrame, key: str) -> DataFrame:
    """Per ``key``: point count, mean lat/lon (plain means) and the (lat, lon) path in ``idx`` order."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col("idx").alias("i"), F.col("lat").cast("double").alias("lat"),
                                                 F.col("lon").cast("double").alias("lon"))))
    return points.groupBy(key).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(F.col("lat").cast("double")).alias("center_lat"),
        F.avg(F.col("lon").cast("double")).alias("center_lon"),
        F.transform(pairs, lambda p: F.struct(p["lat"].alias("lat"), p["lon"].alias("lon"))).alias("path"),
    )


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one JSON text per row to ``path`` (text files, one document per line)."""
    df.select(column).write.mode("overwrite").text(path)

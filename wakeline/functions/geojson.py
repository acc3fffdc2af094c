"""GeoJSON Point features and FeatureCollections as JSON text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .times import iso_text

# Keep NULL properties in the JSON instead of dropping the keys.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def feature_struct(ts="timestamp", lat="lat", lon="lon", sog="sog", cog="cog", heading="heading") -> Column:
    """A GeoJSON Point feature as a struct: coordinates [lon, lat], time and motion properties."""
    return F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Point").alias("type"),
            F.array(F.col(lon).cast("double"), F.col(lat).cast("double")).alias("coordinates"),
        ).alias("geometry"),
        F.struct(
            iso_text(F.col(ts)).alias("timestamp"),
            F.col(sog).alias("sog"),
            F.col(cog).alias("cog"),
            F.col(heading).alias("heading"),
        ).alias("properties"),
    )


def feature_json(**cols) -> Column:
    """JSON text of :func:`feature_struct`."""
    return F.to_json(feature_struct(**cols), JSON_OPTIONS)


def collection_json(features: Column) -> Column:
    """JSON text of a FeatureCollection from an array of feature structs (in order)."""
    return F.to_json(F.struct(F.lit("FeatureCollection").alias("type"), features.alias("features")), JSON_OPTIONS)


def ordered_features(idx: str = "idx") -> Column:
    """Aggregate: the feature structs of a group ordered by ``idx``."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col(idx).alias("i"), feature_struct().alias("f"))))
    return F.transform(pairs, lambda p: p["f"])

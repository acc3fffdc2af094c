"""Per-vessel lookups: identity summary, latest track position and overviews.

"Newest" is decided by an aggregate (``min_by`` over an ordering key), not by
a window: the aggregate is computed partially on every partition before the
shuffle, so a vessel with a huge number of reports costs one small row per
partition instead of one huge task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import TIE_BREAKERS
from .requests import check_mmsi

SUMMARY_FIELDS = [
    "vessel_name", "imo", "call_sign", "vessel_type", "length", "width", "draft", "cargo", "transceiver_class",
]
POSITION_FIELDS = ["lat", "lon", "sog", "cog", "heading"]


def newest_first_key(time_col: str, tie_breakers: list[str]) -> Column:
    """A struct whose minimum is the newest row, ties broken ascending with NULLs last."""
    parts = [(-F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time_col))).alias("t")]
    for i, c in enumerate(tie_breakers):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    return F.struct(*parts)


def vessel_summary(cleaned: DataFrame, mmsi: int | None = None) -> DataFrame:
    """Identity, dimensions, cargo and last-seen time from each vessel's newest cleaned report.

    Flagged reports count; NULLs of the newest report are not filled from older ones.
    ``mmsi`` restricts the result to one vessel (the filter reaches the scan).
    """
    if check_mmsi(mmsi) is not None:
        cleaned = cleaned.filter(F.col("mmsi") == mmsi)
    key = newest_first_key("base_datetime", TIE_BREAKERS + SUMMARY_FIELDS)
    newest = F.min_by(F.struct(*[F.col(c) for c in SUMMARY_FIELDS + ["base_datetime"]]), key)
    return (
        cleaned.groupBy("mmsi")
        .agg(newest.alias("_n"))
        .select("mmsi", *[F.col(f"_n.{c}").alias(c) for c in SUMMARY_FIELDS], F.col("_n.base_datetime").alias("last_seen"))
    )


def latest_position(tracks: DataFrame, mmsi: int | None = None) -> DataFrame:
    """Each tracked vessel's newest track position; ``mmsi`` restricts it to one vessel."""
    if check_mmsi(mmsi) is not None:
        tracks = tracks.filter(F.col("mmsi") == mmsi)
    key = newest_first_key("position_timestamp", TIE_BREAKERS)
    newest = F.min_by(F.struct(F.col("position_timestamp"), *[F.col(c) for c in POSITION_FIELDS]), key)
    return (
        tracks.groupBy("mmsi")
        .agg(newest.alias("_n"))
        .select("mmsi", F.col("_n.position_timestamp").alias("timestamp"), *[F.col(f"_n.{c}").alias(c) for c in POSITION_FIELDS])
    )


def vessels_without_track(cleaned: DataFrame, summary: DataFrame, latest: DataFrame) -> DataFrame:
    """Vessels with a summary but no track position, with their cleaned and flagged row counts."""
    counts = cleaned.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("cleaned_rows"),
        F.count(F.col("flag_reason")).alias("flagged_rows"),
    )
    return (
        summary.join(latest.select("mmsi"), "mmsi", "left_anti")
        .join(counts, "mmsi", "left")
        .select("mmsi", "last_seen", "cleaned_rows", "flagged_rows")
    )


def vessel_overview(summary: DataFrame, latest: DataFrame, anomalies: DataFrame) -> DataFrame:
    """One row per vessel: summary, latest track position and anomaly counts by type."""
    counts = anomalies.groupBy("mmsi").agg(
        F.count(F.when(F.col("anomaly_type") == "high_speed", 1)).alias("high_speed_events"),
        F.count(F.when(F.col("anomaly_type") == "cog_jump", 1)).alias("cog_jump_events"),
        F.count(F.when(F.col("anomaly_type") == "duplicate_mmsi_timestamp", 1)).alias("duplicate_events"),
    )
    pos = latest.select(
        "mmsi", F.col("timestamp").alias("latest_timestamp"), F.col("lat").alias("latest_lat"), F.col("lon").alias("latest_lon")
    )
    out = summary.join(pos, "mmsi", "left").join(counts, "mmsi", "left")
    return out.select(
        *summary.columns, "latest_timestamp", "latest_lat", "latest_lon",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["high_speed_events", "cog_jump_events", "duplicate_events"]],
    )


"""Anomaly rules over cleaned reports.

Three rules read every cleaned report, flagged or not:

* ``high_speed`` - reported speed over ground above a threshold (60 knots);
  the "not available" code 102.3 counts as data and fires.
* ``cog_jump`` - course over ground changing by more than 90 degrees (the
  shorter way round the circle) from the vessel's previous report, at most
  five minutes earlier.
* ``duplicate_mmsi_timestamp`` - one event per (vessel, instant) reported
  more than once, however the time was spelled.

Events keep their own payload as a JSON object of numbers (``details``).
Identical events are kept, never deduplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import MICROS_PER_SECOND, micros_between
from ..plans.vessel_scan import DEFAULT_TARGET_ROWS, with_previous
from ..schemas import COG_JUMP, DUPLICATE_MMSI_TIMESTAMP, HIGH_SPEED

REPORT_ORDER = ["base_datetime", "lat", "lon", "cog", "sog", "heading"]

DETAILS_SCHEMA = "sog decimal(5,2), diff decimal(7,2), cur_cog decimal(5,2), prev_cog decimal(5,2), count bigint"


def high_speed_events(cleaned: DataFrame, knots: float = 60) -> DataFrame:
    """Reports whose own (rounded) speed over ground exceeds ``knots``."""
    return cleaned.filter(F.col("sog") > F.lit(knots)).select(
        "mmsi", F.col("base_datetime").alias("position_timestamp"), "sog"
    )


def circular_difference(a, b):
    """Smaller angle between two courses: min(|a - b|, 360 - |a - b|), as decimal(7,2)."""
    d = F.abs(a - b)
    return F.least(d, F.lit(360) - d).cast("decimal(7,2)")


def cog_jump_events(
    cleaned: DataFrame,
    degrees: float = 90,
    seconds: int = 300,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Course jumps of more than ``degrees`` from the immediately previous report.

    The previous report is the one just before in vessel order (time, then
    lat, lon, cog, sog, heading, NULLs last).  A NULL course on either side
    means no event; the gap must be 0 to ``seconds`` inclusive.
    """
    legs = with_previous(
        cleaned.select("mmsi", *REPORT_ORDER), REPORT_ORDER, ["base_datetime", "cog"], target_rows=target_rows
    )
    gap = micros_between(F.col("prev_base_datetime"), F.col("base_datetime"))
    diff = circular_difference(F.col("cog"), F.col("prev_cog"))
    return legs.filter(
        F.col("prev_cog").isNotNull()
        & F.col("cog").isNotNull()
        & (gap <= seconds * MICROS_PER_SECOND)
        & (diff > F.lit(degrees))
    ).select(
        "mmsi",
        F.col("base_datetime").alias("position_timestamp"),
        "prev_cog",
        F.col("cog").alias("cur_cog"),
        diff.alias("diff"),
        (gap / MICROS_PER_SECOND).cast("long").alias("gap_seconds"),
    )


def duplicate_timestamp_events(cleaned: DataFrame) -> DataFrame:
    """(vessel, instant) pairs held by more than one cleaned report, with the row count."""
    return (
        cleaned.groupBy("mmsi", F.col("base_datetime").alias("position_timestamp"))
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
    )


def detect_anomalies(cleaned: DataFrame, at: dt.datetime, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """The anomaly event table: all three rules, identical events kept."""
    created = F.lit(at).cast("timestamp").alias("created_at")
    speed = high_speed_events(cleaned).select(
        "mmsi", "position_timestamp", F.lit(HIGH_SPEED).alias("anomaly_type"),
        F.to_json(F.struct("sog")).alias("details"), created,
    )
    jump = cog_jump_events(cleaned, target_rows=target_rows).select(
        "mmsi", "position_timestamp", F.lit(COG_JUMP).alias("anomaly_type"),
        F.to_json(F.struct("diff", "cur_cog", "prev_cog")).alias("details"), created,
    )
    dups = duplicate_timestamp_events(cleaned).select(
        "mmsi", "position_timestamp", F.lit(DUPLICATE_MMSI_TIMESTAMP).alias("anomaly_type"),
        F.to_json(F.struct("count")).alias("details"), created,
    )
    return speed.unionByName(jump).unionByName(dups)


def parse_details(anomalies: DataFrame) -> DataFrame:
    """Add the payload fields of ``details`` as typed columns (NULL where a rule has none)."""
    return anomalies.withColumn("_d", F.from_json("details", DETAILS_SCHEMA)).select(
        *anomalies.columns, *[F.col(f"_d.{c}").alias(c) for c in ["sog", "diff", "cur_cog", "prev_cog", "count"]]
    )


def anomaly_events_flat(anomalies: DataFrame) -> DataFrame:
    """Events with their payload spread over flat numeric columns."""
    return parse_details(anomalies).select(
        "mmsi", "position_timestamp", "anomaly_type", "sog", "diff", "cur_cog", "prev_cog", "count"
    )

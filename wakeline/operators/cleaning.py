"""Validation, data-quality flags, typing and normalisation of raw reports.

Order matters: rows are validated first, flags are computed on the raw values
(a blank name or a malformed IMO is not "missing"), and only then are values
typed and normalised.  Duplicates are flagged, never removed: every row of a
repeated (vessel, time text) group carries the flag and the group size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import point
from ..functions.times import report_time
from ..schemas import MMSI_MAX, MMSI_MIN

STATIC_FIELDS = ["VesselName", "IMO", "CallSign", "VesselType", "Length", "Width", "Draft", "Cargo"]

# Validation checks in the order they are reported for a rejected row.
REJECT_RULES = [
    ("mmsi_missing", lambda: F.col("MMSI").isNull()),
    ("mmsi_range", lambda: ~F.col("MMSI").between(MMSI_MIN, MMSI_MAX)),
    ("time_missing", lambda: F.col("BaseDateTime").isNull()),
    ("lat_missing", lambda: F.col("LAT").isNull()),
    ("lon_missing", lambda: F.col("LON").isNull()),
    ("lat_range", lambda: ~F.col("LAT").between(-90.0, 90.0)),
    ("lon_range", lambda: ~F.col("LON").between(-180.0, 180.0)),
]


def is_valid() -> Column:
    """True for a report with a nine-digit MMSI, a time, and a position on the globe."""
    return (
        F.col("MMSI").isNotNull()
        & F.col("BaseDateTime").isNotNull()
        & F.col("MMSI").between(MMSI_MIN, MMSI_MAX)
        & F.col("LAT").isNotNull()
        & F.col("LON").isNotNull()
        & F.col("LAT").between(-90.0, 90.0)
        & F.col("LON").between(-180.0, 180.0)
    )


def validate_reports(raw: DataFrame) -> DataFrame:
    """Keep the reports that pass validation (bounds inclusive)."""
    return raw.filter(is_valid())


def reject_reason() -> Column:
    """The first validation check a report fails, NULL when it passes."""
    expr = None
    for name, rule in REJECT_RULES:
        failed = rule()
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def rejected_reports(raw: DataFrame) -> DataFrame:
    """Reports that validation drops, unchanged, with the first check each fails."""
    return raw.filter(~F.coalesce(is_valid(), F.lit(False))).withColumn("reason", reject_reason())


def duplicate_groups(valid: DataFrame) -> DataFrame:
    """(MMSI, time text) groups held by more than one valid report.

    ``record_count`` counts rows, repeats included; ``unique_positions`` counts
    distinct (LAT, LON) pairs.  Time text is compared exactly, so two spellings
    of one instant are two groups.  Both counts are computed with partial
    (map-side) aggregation, so a very frequent key does not land in one task
    with all its rows.
    """
    return (
        valid.groupBy(F.col("MMSI").alias("mmsi"), F.col("BaseDateTime").alias("base_datetime_text"))
        .agg(F.count(F.lit(1)).alias("record_count"), F.count_distinct("LAT", "LON").alias("unique_positions"))
        .filter(F.col("record_count") > 1)
    )


def attach_duplicate_stats(valid: DataFrame, groups: DataFrame) -> DataFrame:
    """Left-join the duplicate groups back to the reports on (MMSI, time text).

    Adaptive execution picks a broadcast join when the group table turns out
    small and splits a skewed partition of the report side otherwise.
    """
    g = groups.select(
        F.col("mmsi").alias("_g_mmsi"),
        F.col("base_datetime_text").alias("_g_text"),
        F.col("record_count").alias("_g_count"),
        F.col("unique_positions").alias("_g_positions"),
    )
    return valid.join(
        g, (valid["MMSI"] == g["_g_mmsi"]) & (valid["BaseDateTime"] == g["_g_text"]), "left"
    ).drop("_g_mmsi", "_g_text")


def flag_reason() -> Column:
    """Comma-joined data-quality flags of a report, NULL when there are none."""
    in_group = F.col("_g_count").isNotNull()
    zero = F.when((F.col("LAT") == 0.0) & (F.col("LON") == 0.0), F.lit("zero_position"))
    missing_any = F.lit(False)
    for c in STATIC_FIELDS:
        missing_any = missing_any | F.col(c).isNull()
    missing = F.when(missing_any, F.lit("missing_non_critical"))
    exact = F.when(in_group & (F.col("_g_positions") == 1), F.lit("exact_duplicate"))
    moved = F.when(in_group & (F.col("_g_positions") > 1), F.lit("same_time_diff_position"))
    return F.nullif(F.concat_ws(",", zero, missing, exact, moved), F.lit(""))


def _code(c: str) -> Column:
    """A code column as int, rounding half to even."""
    return F.bround(F.col(c), 0).cast("int")


def _blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def cast_reports(flagged: DataFrame, at: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type, rename and normalise flagged reports into the cleaned schema.

    Decimal columns round half away from zero and integer codes half to even;
    casts are ANSI, so an out-of-range value fails the job instead of being
    silently wrapped.  Columns named in ``keep`` are passed through at the end.
    """
    imo = F.trim(F.col("IMO"))
    return flagged.select(
        F.col("MMSI").cast("long").alias("mmsi"),
        report_time("BaseDateTime").alias("base_datetime"),
        F.col("LAT").cast("decimal(10,6)").alias("lat"),
        F.col("LON").cast("decimal(10,6)").alias("lon"),
        F.col("SOG").cast("decimal(5,2)").alias("sog"),
        F.col("COG").cast("decimal(5,2)").alias("cog"),
        _code("Heading").alias("heading"),
        _blank_to_null(F.lower(F.trim(F.col("VesselName")))).alias("vessel_name"),
        _blank_to_null(F.upper(F.trim(F.col("CallSign")))).alias("call_sign"),
        F.when(imo.rlike(r"^IMO[0-9]{7}\z"), imo).alias("imo"),
        _code("VesselType").alias("vessel_type"),
        _code("Status").alias("status"),
        F.col("Length").cast("decimal(6,2)").alias("length"),
        F.col("Width").cast("decimal(5,2)").alias("width"),
        F.col("Draft").cast("decimal(4,2)").alias("draft"),
        F.nullif(_code("Cargo"), F.lit(0)).alias("cargo"),
        _blank_to_null(F.trim(F.col("TransceiverClass"))).alias("transceiver_class"),
        F.col("flag_reason"),
        F.coalesce(F.col("_g_count"), F.lit(1)).cast("long").alias("duplicate_count"),
        point("LON", "LAT").alias("location_point"),
        F.lit(at).cast("timestamp").alias("processed_at"),
        *[F.col(c) for c in keep],
    )


def clean_reports(raw: DataFrame, at: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate, flag, type and normalise raw reports (one output row per valid input row).

    ``raw`` must already have missing values normalised.  Columns named in
    ``keep`` (such as the delivery file name) are carried along at the end.
    """
    # One shuffle on the duplicate key: the group counts and the join back to
    # the reports then run inside each partition without further exchanges.
    valid = validate_reports(raw).repartition("MMSI", "BaseDateTime")
    flagged = attach_duplicate_stats(valid, duplicate_groups(valid)).withColumn("flag_reason", flag_reason())
    return cast_reports(flagged, at, keep)

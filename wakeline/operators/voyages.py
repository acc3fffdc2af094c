"""What tracks tell about vessels: where they lay still, whom they met, and under which identity they reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine_km
from ..functions.times import MICROS_PER_SECOND, hours_between, micros_between
from ..plans.vessel_scan import DEFAULT_TARGET_ROWS, SCAN_COLUMNS, with_previous, with_running
from ..session import cut_lineage, setting
from .tracks import leg_metrics, movement_label, trusted_legs

IDENTITY = ["vessel_name", "imo", "call_sign", "vessel_type"]
#: Cells along each side of a block in the search for encounters.
BLOCK_CELLS = 16


def placed_reports(cleaned: DataFrame) -> DataFrame:
    """Cleaned reports, flagged or not, without those at position zero."""
    return cleaned.where(~F.coalesce(F.contains("flag_reason", F.lit("zero_position")), F.lit(False)))


def vessel_stops(cleaned: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Each longest series of successive slow legs of a vessel: when, how long and where it lay still.

    A stop starts with the report before its first slow leg.  Any other leg ends
    it; reports at the time of the report before have no leg and are left out.
    """
    slow = movement_label() == "anchored"
    repeated = F.coalesce(F.col("gap_us") == 0, F.lit(False))
    legs = leg_metrics(trusted_legs(cleaned, target_rows)).select(
        "mmsi", *SCAN_COLUMNS, "base_datetime", "prev_position_timestamp", "lat", "lon",
        slow.alias("slow"), (~slow & ~repeated).cast("long").alias("ends"),
    )
    # All slow legs between two others have the same number of ended series before them.
    numbered = with_running(legs, {"series": F.col("ends")}).where("slow")
    stops = numbered.groupBy("mmsi", "series").agg(
        F.min("prev_position_timestamp").alias("started_at"),
        F.max("base_datetime").alias("ended_at"),
        F.count(F.lit(1)).alias("reports"),
        *[(F.sum(c).cast("double") / F.count(c)).alias(f"center_{c}") for c in ("lat", "lon")],
    )
    hours = hours_between("started_at", "ended_at").alias("hours")
    return stops.select("mmsi", "started_at", "ended_at", hours, "reports", "center_lat", "center_lon")


def vessel_registry(cleaned: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Which name, IMO number, call sign and type each vessel id reported, and from when to when.

    One row per version: a series of equal values in time order, values of one
    instant in alphabetical order.  Missing values neither end nor start one.
    """
    reported = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in IDENTITY]))
    values = (
        cleaned.select("mmsi", "base_datetime", reported.alias("r"))
        .where(F.col("r.value").isNotNull())
        .select(F.struct("mmsi", "r.attribute").alias("of"), F.to_date("base_datetime").alias("day"), "base_datetime", "r.value")
    )
    ordered = with_previous(_series_parts(values), ["base_datetime", "value"], ["value"], key="of", target_rows=target_rows)
    starts = ~F.col("value").eqNullSafe(F.col("prev_value"))
    numbered = with_running(ordered.withColumn("starts", starts.cast("long")), {"version": F.col("starts")}, key="of")
    # The first report of a version also tells when the one before it ended.
    no_time = F.lit(None).cast("timestamp_ntz")
    own = F.struct("version", "value", F.col("base_datetime").alias("from"), no_time.alias("to"), "reports")
    before = F.struct(
        (F.col("version") - 1).alias("version"), F.lit(None).cast("string").alias("value"),
        no_time.alias("from"), F.col("base_datetime").alias("to"), F.lit(0).cast("long").alias("reports"),
    )
    follows = (F.col("starts") == 1) & (F.col("version") > 1)
    facts = numbered.select("of", F.explode(F.when(follows, F.array(own, before)).otherwise(F.array(own))).alias("f"))
    return (
        facts.groupBy("of", "f.version")
        .agg(
            F.max("f.value").alias("value"), F.min("f.from").alias("valid_from"), F.min("f.to").alias("valid_to"),
            F.sum("f.reports").alias("reports"),
        )
        .select("of.mmsi", "of.attribute", "version", "value", "valid_from", "valid_to", "reports")
    )


def _series_parts(values: DataFrame) -> DataFrame:
    """Few rows that stand for all reported values: one per day without a change, one per instant and value on other days.

    Most vessels report the same values all day, so little is left to be put in order.
    """
    count = F.count(F.lit(1)).alias("reports")
    daily = cut_lineage(values.groupBy("of", "day", "value").agg(F.min("base_datetime").alias("base_datetime"), count))
    changing = daily.groupBy("of", "day").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("of", "day")
    steady = daily.join(changing, ["of", "day"], "left_anti").select("of", "base_datetime", "value", "reports")
    detailed = values.join(changing, ["of", "day"], "left_semi").groupBy("of", "base_datetime", "value").agg(count)
    return cut_lineage(steady.unionByName(detailed))


def vessel_encounters(cleaned: DataFrame, distance_km: float = 1.0, seconds: float = 300) -> DataFrame:
    """Pairs of vessels with reports at most ``distance_km`` and ``seconds`` apart: how often, when and how near.

    Positions are taken as points in space, so neither the antimeridian nor the
    poles are special, and space and time are cut into cells.  One report of a
    contact is looked up in its own cell, the other in every cell within reach
    (at most two along each axis), so each contact is found exactly once.
    Reports travel to blocks of many cells and are dealt to the cells only
    there, as few of them are within reach of a second block.
    """
    # Both sides of the search start from these rows.
    reports = cut_lineage(placed_reports(cleaned).select("mmsi", F.col("base_datetime").alias("at"), "lat", "lon"))
    lat, lon = F.radians(F.col("lat").cast("double")), F.radians(F.col("lon").cast("double"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    reach = distance_km * (1 + 1e-9) + 1e-6  # leaves room for rounding
    axes: dict[str, tuple[Column, float]] = {
        "x": (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon), reach),
        "y": (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon), reach),
        "z": (EARTH_RADIUS_KM * F.sin(lat), reach),
        "t": (micros_between(epoch, F.col("at")) / MICROS_PER_SECOND, seconds + 1e-3),
    }
    cell = {axis: F.floor(value / (2 * near)) for axis, (value, near) in axes.items()}
    first = {axis: F.floor((value - near) / (2 * near)) for axis, (value, near) in axes.items()}
    last = {axis: F.floor((value + near) / (2 * near)) for axis, (value, near) in axes.items()}

    def along(c: Column) -> Column:
        return F.floor(c / BLOCK_CELLS)

    def in_blocks(placed: DataFrame, block: Column) -> DataFrame:
        return placed.select(*reports.columns, block.alias("block")).repartition("block").distinct()

    own = in_blocks(reports, F.xxhash64(*[along(c) for c in cell.values()])).select(
        *[F.col(c).alias(f"{c}_a") for c in reports.columns], "block", *[c.alias(axis) for axis, c in cell.items()]
    )
    within = reports
    for axis in axes:
        within = within.withColumn(axis, F.explode(F.sequence(along(first[axis]), along(last[axis]))))
    within = in_blocks(within, F.xxhash64(*axes))
    for axis in axes:
        within = within.withColumn(axis, F.explode(F.sequence(first[axis], last[axis])))
    within = within.where(F.col("block") == F.xxhash64(*[along(F.col(axis)) for axis in axes])).select(
        *[F.col(c).alias(f"{c}_b") for c in reports.columns], "block", *axes
    )
    apart = F.abs(micros_between(F.col("at_a"), F.col("at_b"))) <= int(seconds * MICROS_PER_SECOND)
    km = haversine_km("lat_a", "lon_a", "lat_b", "lon_b")
    # Hashing the own cells leaves the many rows that look into them unsorted.
    found = within.join(own.hint("shuffle_hash"), ["block", *axes])
    contacts = found.where((F.col("mmsi_a") < F.col("mmsi_b")) & apart).withColumn("km", km)
    pairs = contacts.where(F.col("km") <= distance_km).groupBy("mmsi_a", "mmsi_b").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.min(F.least("at_a", "at_b")).alias("first_at"),
        F.max(F.greatest("at_a", "at_b")).alias("last_at"),
        F.min("km").alias("closest_km"),
    )
    # Rows that share a block are in one partition already: join them there.
    with setting(cleaned.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        return cut_lineage(pairs)

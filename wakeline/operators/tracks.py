"""Vessel tracks: trusted reports with movement metrics, running values and labels.

A track is the time-ordered sequence of a vessel's *trusted* reports (cleaned
reports without any data-quality flag).  For each report the job derives the
gap to the previous trusted report, the planar Web Mercator distance, a derived
speed, the course change and the disagreement between reported and derived
speed; then running totals along the track, three labels and a potential
anomaly hint.  Reports that follow a gap of more than 72 hours are removed at
the very end, after every running value has been computed, so they still count
towards the rows after them.

All per-vessel ordered work goes through :mod:`wakeline.plans.vessel_scan`, so
a vessel with a very large number of reports is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import KNOTS_PER_KMH, haversine_km, mercator_km, point
from ..functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, micros_between
from ..plans.vessel_scan import DEFAULT_TARGET_ROWS, drop_scan_columns, with_previous, with_running
from ..schemas import TRACK_COLUMNS
from .anomalies import REPORT_ORDER, circular_difference

# Vessel order for tracks: report order, then identity columns so that fully
# tied rows still get a reproducible sequence.
TRACK_ORDER = REPORT_ORDER + ["vessel_name", "imo", "vessel_type"]
#: The columns of cleaned reports that tracks, and the anomaly rules, are made from.
TRACK_INPUT = ["mmsi", *TRACK_ORDER, "flag_reason"]

HOUR = MICROS_PER_HOUR
MAX_SPEED_GAP_US = 24 * HOUR          # derived speed only for gaps up to a day
PRUNE_GAP_US = 72 * HOUR              # rows after a longer gap leave the track
TURN_GAP_US = 300 * MICROS_PER_SECOND  # course-change hint only within five minutes


def trusted_positions(cleaned: DataFrame) -> DataFrame:
    """Cleaned reports without any data-quality flag."""
    return cleaned.filter(F.col("flag_reason").isNull())


def trusted_legs(cleaned: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS, seed: DataFrame | None = None) -> DataFrame:
    """Every trusted report with its rank and the previous trusted report's values.

    Adds ``position_sequence``, ``prev_position_timestamp``, ``prev_lat``,
    ``prev_lon``, ``prev_cog``, ``gap_us`` (microseconds since the previous
    report) and ``hours_since_prev_position``.
    """
    trusted = trusted_positions(cleaned).select(
        "mmsi", "vessel_name", "imo", "vessel_type", "base_datetime", "lat", "lon", "sog", "cog", "heading"
    )
    legs = with_previous(trusted, TRACK_ORDER, ["base_datetime", "lat", "lon", "cog"], target_rows=target_rows, seed=seed)
    gap = micros_between(F.col("prev_base_datetime"), F.col("base_datetime"))
    return legs.select(
        *[c for c in legs.columns if c not in ("seq", "prev_base_datetime")],
        F.col("seq").alias("position_sequence"),
        F.col("prev_base_datetime").alias("prev_position_timestamp"),
        gap.alias("gap_us"),
        (gap / HOUR).alias("hours_since_prev_position"),
    )


def leg_metrics(legs: DataFrame) -> DataFrame:
    """Distance, derived speed, course change and speed discrepancy from the previous report."""
    gap = F.col("gap_us")
    dist = mercator_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    timed = (gap > 0) & (gap <= MAX_SPEED_GAP_US)
    with_dist = legs.withColumn("distance_km_from_prev", dist)
    speed = F.when(
        timed & F.col("distance_km_from_prev").isNotNull(),
        F.col("distance_km_from_prev") / F.col("hours_since_prev_position") * F.lit(KNOTS_PER_KMH),
    )
    with_speed = with_dist.withColumn("calculated_speed_knots", speed)
    return with_speed.select(
        "*",
        F.when(F.col("cog").isNotNull() & F.col("prev_cog").isNotNull(), circular_difference(F.col("cog"), F.col("prev_cog"))).alias(
            "course_change_degrees"
        ),
        F.when(
            F.col("sog").isNotNull() & F.col("calculated_speed_knots").isNotNull(),
            F.abs(F.col("sog").cast("double") - F.col("calculated_speed_knots")),
        ).alias("speed_difference_knots"),
    )


def continuity_label() -> Column:
    """How regular reporting is, from the gap to the previous report."""
    gap = F.col("gap_us")
    return (
        F.when(F.col("position_sequence") == 1, "first_position")
        .when(gap.isNull(), "data_gap")
        .when(gap <= 0.5 * HOUR, "high_frequency")
        .when(gap <= 2 * HOUR, "normal_frequency")
        .when(gap <= 6 * HOUR, "low_frequency")
        .when(gap <= 24 * HOUR, "daily_report")
        .otherwise("large_gap")
    )


def movement_label() -> Column:
    """Movement class from the derived speed in knots."""
    v = F.col("calculated_speed_knots")
    return (
        F.when(F.col("position_sequence") == 1, "initial")
        .when(v.isNull(), "stationary_or_gap")
        .when(v < 0.5, "anchored")
        .when(v < 5, "slow_movement")
        .when(v < 15, "normal_transit")
        .when(v < 25, "fast_transit")
        .when(v < 60, "high_speed")
        .otherwise("anomalous_speed")
    )


def quality_score() -> Column:
    """Position quality from 0.3 to 1.0, by gap and agreement of reported and derived speed."""
    gap = F.col("gap_us")
    dv = F.col("speed_difference_knots")
    return (
        F.when(F.col("position_sequence") == 1, 0.8)
        .when(gap.isNull(), 0.3)
        .when(gap > 24 * HOUR, 0.4)
        .when(dv > 20, 0.5)
        .when((gap <= 2 * HOUR) & F.col("distance_km_from_prev").isNotNull(), 1.0)
        .when(gap <= 6 * HOUR, 0.9)
        .otherwise(0.7)
        .cast("double")
    )


def hint_fast() -> Column:
    return F.coalesce(F.col("calculated_speed_knots") > 60, F.lit(False))


def hint_turn() -> Column:
    return F.coalesce((F.col("course_change_degrees") > 90) & (F.col("gap_us") <= TURN_GAP_US), F.lit(False))


def hint_mismatch() -> Column:
    return F.coalesce(F.col("speed_difference_knots") > 30, F.lit(False))


def with_labels(legs: DataFrame) -> DataFrame:
    """Continuity, movement class, quality score and the potential-anomaly hint."""
    return legs.select(
        "*",
        continuity_label().alias("track_continuity"),
        movement_label().alias("movement_classification"),
        quality_score().alias("position_quality_score"),
        (hint_fast() | hint_turn() | hint_mismatch()).alias("has_potential_anomaly"),
    )


def track_rows(
    cleaned: DataFrame, at: dt.datetime, target_rows: int = DEFAULT_TARGET_ROWS, seed: DataFrame | None = None
) -> DataFrame:
    """All trusted reports with every track column, before long-gap pruning.

    Adds ``gap_us`` and ``quality_total`` (the running sum of quality scores),
    which is what :func:`track_seed` needs to continue a track later.
    ``seed`` (from :func:`track_seed`) continues tracks whose earlier trusted
    reports are not in ``cleaned``.
    """
    running = with_running(
        with_labels(leg_metrics(trusted_legs(cleaned, target_rows, seed))),
        sums={
            "cumulative_distance_km": F.coalesce(F.col("distance_km_from_prev"), F.lit(0.0)),
            "_quality_total": F.col("position_quality_score"),
        },
        trailing={"_speed_last5": (F.coalesce(F.col("calculated_speed_knots"), F.lit(0.0)), 5)},
        seed=seed,
    )
    seq = F.col("position_sequence")
    run_ts = F.lit(at).cast("timestamp")
    return drop_scan_columns(running).select(
        "mmsi", "vessel_name", "imo", "vessel_type",
        F.col("base_datetime").alias("position_timestamp"),
        "lat", "lon",
        point("lon", "lat").alias("location_point"),
        "position_sequence", "sog", "cog", "heading",
        "prev_position_timestamp", "hours_since_prev_position", "distance_km_from_prev",
        "calculated_speed_knots", "course_change_degrees", "speed_difference_knots",
        F.col("cumulative_distance_km").cast("double").alias("cumulative_distance_km"),
        seq.alias("total_positions_in_track"),
        (F.col("_speed_last5") / F.least(seq, F.lit(5))).alias("avg_speed_last_5_positions"),
        "track_continuity", "movement_classification", "position_quality_score",
        (F.col("_quality_total") / seq).alias("running_track_quality_score"),
        "has_potential_anomaly",
        run_ts.cast("timestamp_ntz").alias("track_processed_at"),
        F.concat(F.date_format(run_ts, "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC")).alias("dbt_run_timestamp"),
        "gap_us",
        F.col("_quality_total").alias("quality_total"),
    )


def day_ends(rows: DataFrame) -> DataFrame:
    """Per vessel and UTC day, the state of its track after the day's last report: mmsi, day, last and tail.

    ``rows`` are unpruned rows of :func:`track_rows`.  ``last`` has the last row's
    rank, place, course and running totals, and ``tail`` the derived speeds of
    the day's last four rows.
    """
    last = F.max_by(
        F.struct("position_sequence", "position_timestamp", "lat", "lon", "cog", "cumulative_distance_km", "quality_total"),
        "position_sequence",
    )
    daily = rows.withColumn("day", F.to_date("position_timestamp"))
    ends = daily.groupBy("mmsi", "day").agg(last.alias("last"))
    speed = F.struct("position_sequence", F.coalesce("calculated_speed_knots", F.lit(0.0)).alias("v"))
    tails = (
        daily.join(ends.select("mmsi", "day", F.col("last.position_sequence").alias("_s")), ["mmsi", "day"])
        .filter(F.col("position_sequence") > F.col("_s") - 4)
        .groupBy("mmsi", "day")
        .agg(F.sort_array(F.collect_list(speed)).alias("tail"))
    )
    return ends.join(tails, ["mmsi", "day"])


def seed_from_ends(ends: DataFrame) -> DataFrame:
    """Per vessel, the state its track continues from: what ``seed`` of :func:`track_rows` takes.

    ``ends`` has the vessels' :func:`day_ends` before some point in time.  Each
    day has at least one report, so the last four days hold the last four speeds.
    """
    newest = Window.partitionBy("mmsi").orderBy(F.col("day").desc())
    recent = ends.withColumn("_n", F.row_number().over(newest)).where("_n <= 4")
    states = recent.groupBy("mmsi").agg(F.max_by("last", "day").alias("_l"), F.sort_array(F.flatten(F.collect_list("tail"))).alias("_t"))
    speeds = F.slice("_t", F.greatest(F.size("_t") - 3, F.lit(1)), F.lit(4))
    return states.select(
        "mmsi",
        F.col("_l.position_sequence").alias("rows_before"),
        F.struct(
            F.col("_l.position_timestamp").alias("base_datetime"), F.col("_l.lat").alias("lat"),
            F.col("_l.lon").alias("lon"), F.col("_l.cog").alias("cog"),
        ).alias("last"),
        F.col("_l.cumulative_distance_km").alias("tot_cumulative_distance_km"),
        F.col("_l.quality_total").alias("tot__quality_total"),
        # Stored states are nullable, but a track has no null speed here.
        F.transform(speeds, lambda e: F.coalesce(e["v"], F.lit(0.0))).alias("tail__speed_last5"),
    )


def track_seed(earlier_rows: DataFrame) -> DataFrame:
    """The seed that continues the tracks after ``earlier_rows``, unpruned rows of :func:`track_rows`."""
    return seed_from_ends(day_ends(earlier_rows))


def keep_in_track() -> Column:
    """Track rows kept: those without a gap of more than 72 hours before them."""
    return F.coalesce(F.col("gap_us") <= PRUNE_GAP_US, F.lit(True))


def build_vessel_tracks(cleaned: DataFrame, at: dt.datetime, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """The vessel track table (28 columns), pruned of rows after a gap over 72 hours."""
    return track_rows(cleaned, at, target_rows).filter(keep_in_track()).select(*TRACK_COLUMNS)


def track_leg_metrics(tracks: DataFrame) -> DataFrame:
    """Per track row: sequence, gap, distance, derived speed, course change, speed discrepancy."""
    return tracks.select(
        "mmsi", "position_timestamp", "lat", "lon", "position_sequence", "prev_position_timestamp",
        "hours_since_prev_position", "distance_km_from_prev", "calculated_speed_knots",
        "course_change_degrees", "speed_difference_knots",
    )


def track_running_metrics(tracks: DataFrame) -> DataFrame:
    """Per track row: running distance and count, five-report speed average, running quality."""
    return tracks.select(
        "mmsi", "position_timestamp", "position_sequence", "cumulative_distance_km",
        "total_positions_in_track", "avg_speed_last_5_positions", "running_track_quality_score",
    )


def track_labels(tracks: DataFrame) -> DataFrame:
    """Per track row: continuity label, movement class, quality score, potential-anomaly hint."""
    return tracks.select(
        "mmsi", "position_timestamp", "position_sequence", "track_continuity",
        "movement_classification", "position_quality_score", "has_potential_anomaly",
    )


def potential_anomalies(track_table: DataFrame) -> DataFrame:
    """Track rows with the potential-anomaly hint and which of its three conditions hold.

    ``track_table`` is the pruned output of :func:`track_rows` (it still has ``gap_us``).
    """
    return track_table.filter(F.col("has_potential_anomaly")).select(
        "mmsi", "position_timestamp", "position_sequence",
        hint_fast().alias("fast"), hint_turn().alias("turn"), hint_mismatch().alias("mismatch"),
    )


def gap_pruned_positions(cleaned: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Trusted reports left out of tracks because they follow a gap of more than 72 hours."""
    legs = trusted_legs(cleaned, target_rows)
    return legs.filter(F.col("gap_us") > PRUNE_GAP_US).select(
        "mmsi", F.col("base_datetime").alias("position_timestamp"), "position_sequence", "hours_since_prev_position"
    )


def haversine_legs(cleaned: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Great-circle distance and speed from each trusted report's previous trusted report."""
    legs = trusted_legs(cleaned, target_rows)
    km = haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    return legs.select(
        "mmsi", F.col("base_datetime").alias("position_timestamp"), "position_sequence",
        km.alias("haversine_km"),
        F.when(F.col("gap_us") > 0, km / F.col("hours_since_prev_position")).alias("speed_kmh"),
    )


def leg_distance_comparison(cleaned: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per leg, the planar Mercator distance next to the great-circle distance and their ratio."""
    legs = trusted_legs(cleaned, target_rows).filter(F.col("position_sequence") > 1)
    merc = mercator_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    hav = haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    out = legs.select(
        "mmsi", F.col("base_datetime").alias("position_timestamp"), "position_sequence",
        merc.alias("mercator_km"), hav.alias("haversine_km"),
    )
    return out.withColumn(
        "ratio",
        F.when(F.col("haversine_km") != 0, F.col("mercator_km") / F.col("haversine_km")),
    )

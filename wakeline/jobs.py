"""Runnable jobs: each takes a Spark session and the folder holding the delivered tables.

The folder is expected to contain ``ais_reports.parquet``, ``feed_files.parquet``,
``track_requests.parquet`` and ``anomaly_requests.parquet``.  Every job
returns a DataFrame over the whole input; jobs whose purpose is to store a
table write it first (below the session's checkpoint folder unless an output
folder is given) and return the stored table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .operators import anomalies as A
from .operators import cleaning as C
from .operators import export as E
from .operators import lookups as L
from .operators import requests as Q
from .operators import thinning as H
from .operators import tracks as T
from .operators import vessels as V
from .operators import voyages as Y
from .operators.answers import answer_requests
from .plans import refresh as P
from .plans.withdraw import last_arrived, withdraw_files
from .sources import ingest as I
from .functions.times import micros_between
from .plans.vessel_scan import DEFAULT_TARGET_ROWS, with_previous
from .schemas import FLAG_LABELS
from .session import cut_lineage, scratch_dir, use_utc
from .sources.reports import load_reports
from .sources.tables import current_version, materialize, register_table, scan_table

ANOMALY_VIEW = "mart_detected_anomalies"


def run_time(at: dt.datetime | None = None) -> dt.datetime:
    """The run time stamped on derived rows: the given one, else now (UTC, whole seconds)."""
    if at is None:
        at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return at


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """A new folder for one stored table: below ``out_dir`` if given, else below the checkpoint folder.

    The folder name is unique per call, so a job never overwrites data that
    was already at the place it was pointed to.
    """
    if not out_dir:
        return scratch_dir(spark, name)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(out_dir, f"{name}-{stamp}-{os.urandom(3).hex()}")


# ---------------------------------------------------------------- building blocks


def raw_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered reports with missing-value tokens and NaN as NULL."""
    use_utc(spark)
    return load_reports(spark, table_path(tables_dir, "ais_reports"))


def cleaned_reports(
    spark: SparkSession, tables_dir: str, at: dt.datetime | None = None, reuse: bool = False, columns: list[str] | None = None
) -> DataFrame:
    """The cleaned report table, or its given columns, computed lazily; with ``reuse`` it is computed once and stored."""
    cleaned = C.clean_reports(raw_reports(spark, tables_dir), run_time(at))
    if columns:
        cleaned = cleaned.select(*columns)
    return cut_lineage(cleaned) if reuse else cleaned


def anomaly_events(
    spark: SparkSession, tables_dir: str, at: dt.datetime | None = None, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """The anomaly event table, computed lazily."""
    return A.detect_anomalies(cleaned_reports(spark, tables_dir, at, reuse=True), run_time(at), target_rows)


def track_table(
    spark: SparkSession, tables_dir: str, at: dt.datetime | None = None, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """The vessel track table, computed lazily."""
    return T.build_vessel_tracks(cleaned_reports(spark, tables_dir, at, reuse=True), run_time(at), target_rows)


# ---------------------------------------------------------------- cleaning


def clean_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Validate, flag, type and normalise every raw report; store the cleaned table by vessel and time."""
    path = _out(spark, out_dir, "cleaned")
    materialize(cleaned_reports(spark, tables_dir, at), path, "base_datetime")
    return scan_table(spark, path)


def rejected_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine the raw reports validation drops, each with the first check it fails."""
    rejected = C.rejected_reports(raw_reports(spark, tables_dir))
    path = _out(spark, out_dir, "quarantine")
    rejected.write.mode("overwrite").parquet(path)
    return scan_table(spark, path)


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(vessel, time text) groups reported more than once among valid reports."""
    return C.duplicate_groups(C.validate_reports(raw_reports(spark, tables_dir)))


def flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reports and vessels per data-quality flag, plus unflagged ones ('none')."""
    cleaned = cleaned_reports(spark, tables_dir)
    items = F.when(F.col("flag_reason").isNull(), F.array(F.lit("none"))).otherwise(F.split("flag_reason", ","))
    per_label = (
        cleaned.select("mmsi", F.explode(items).alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("mmsi").alias("vessels"))
    )
    labels = cleaned.sparkSession.createDataFrame([(x,) for x in FLAG_LABELS + ["none"]], "label string")
    return labels.join(per_label, "label", "left").select(
        "label", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), F.coalesce("vessels", F.lit(0)).cast("long").alias("vessels")
    )


# ---------------------------------------------------------------- anomalies


def detect_anomalies(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, at: dt.datetime | None = None
) -> DataFrame:
    """Detect all anomaly events, store the anomaly table and expose it as the anomaly view."""
    path = _out(spark, out_dir, "anomalies")
    materialize(anomaly_events(spark, tables_dir, at), path, "position_timestamp")
    stored = scan_table(spark, path)
    stored.createOrReplaceTempView(ANOMALY_VIEW)
    return spark.table(ANOMALY_VIEW)


def anomaly_events_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly events with each payload as flat numeric columns."""
    return A.anomaly_events_flat(anomaly_events(spark, tables_dir))


def high_speed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose own speed over ground exceeds 60 knots."""
    return A.high_speed_events(cleaned_reports(spark, tables_dir))


def cog_jump_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abrupt course changes: over 90 degrees from the previous report within five minutes."""
    return A.cog_jump_events(cleaned_reports(spark, tables_dir, reuse=True))


def duplicate_timestamp_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(vessel, instant) pairs reported more than once, however the time was spelled."""
    return A.duplicate_timestamp_events(cleaned_reports(spark, tables_dir))


def anomaly_counts_by_vessel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel and anomaly type: event count, first and last event time."""
    return anomaly_events(spark, tables_dir).groupBy("mmsi", "anomaly_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("position_timestamp").alias("first_at"),
        F.max("position_timestamp").alias("last_at"),
    )


def daily_anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and vessels per UTC day and anomaly type."""
    return (
        anomaly_events(spark, tables_dir)
        .groupBy(F.to_date("position_timestamp").alias("day"), "anomaly_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("mmsi").alias("vessels"))
    )


def anomalies_by_vessel_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and vessels per vessel type (each vessel's latest summary type) and anomaly type."""
    cleaned = cleaned_reports(spark, tables_dir, reuse=True)
    at = run_time()
    events = A.detect_anomalies(cleaned, at)
    types = V.vessel_summary(cleaned).select("mmsi", "vessel_type")
    return (
        events.join(types, "mmsi", "left")
        .groupBy("vessel_type", "anomaly_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("mmsi").alias("vessels"))
    )


# ---------------------------------------------------------------- tracks


def build_vessel_tracks(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, at: dt.datetime | None = None
) -> DataFrame:
    """Build the vessel track table; store it by vessel and time and refresh its statistics."""
    path = _out(spark, out_dir, "tracks")
    materialize(track_table(spark, tables_dir, at), path, "position_timestamp")
    return register_table(spark, "wakeline_tracks", path, analyze=True)


def track_leg_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track row: rank, gap, Mercator distance, derived speed, course change, speed discrepancy."""
    return T.track_leg_metrics(track_table(spark, tables_dir))


def track_running_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track row: running distance and count, five-report speed average, running quality."""
    return T.track_running_metrics(track_table(spark, tables_dir))


def track_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track row: continuity label, movement class, quality score, potential-anomaly hint."""
    return T.track_labels(track_table(spark, tables_dir))


def potential_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track rows carrying the potential-anomaly hint, with the conditions that hold."""
    rows = T.track_rows(cleaned_reports(spark, tables_dir, reuse=True), run_time())
    return T.potential_anomalies(rows.filter(T.keep_in_track()))


def gap_pruned_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted reports left out of tracks because they follow a gap of more than 72 hours."""
    return T.gap_pruned_positions(cleaned_reports(spark, tables_dir, reuse=True))


def haversine_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance and speed between consecutive trusted reports."""
    return T.haversine_legs(cleaned_reports(spark, tables_dir, reuse=True))


def leg_distance_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per leg, Mercator against great-circle distance and their ratio."""
    return T.leg_distance_comparison(cleaned_reports(spark, tables_dir, reuse=True))


def continuity_movement_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track rows and vessels per (continuity label, movement class)."""
    return (
        track_table(spark, tables_dir)
        .groupBy("track_continuity", "movement_classification")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("mmsi").alias("vessels"))
    )


def daily_distance_by_vessel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel and UTC day: track distance, track positions and top derived speed."""
    return (
        track_table(spark, tables_dir)
        .groupBy("mmsi", F.to_date("position_timestamp").alias("day"))
        .agg(
            F.sum(F.coalesce("distance_km_from_prev", F.lit(0.0))).alias("distance_km"),
            F.count(F.lit(1)).alias("positions"),
            F.max("calculated_speed_knots").alias("max_speed_knots"),
        )
    )


def track_quality_by_vessel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel: positions, last sequence, total distance, final and mean quality, hint count."""
    tracks = track_table(spark, tables_dir)
    last = F.max_by(F.struct("cumulative_distance_km", "running_track_quality_score"), "position_sequence")
    return tracks.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("positions"),
        F.max("position_sequence").alias("last_sequence"),
        last.alias("_last"),
        F.avg("position_quality_score").alias("mean_quality"),
        F.count(F.when(F.col("has_potential_anomaly"), 1)).alias("potential_anomalies"),
    ).select(
        "mmsi", "positions", "last_sequence",
        F.col("_last.cumulative_distance_km").alias("total_distance_km"),
        F.col("_last.running_track_quality_score").alias("final_quality"),
        "mean_quality", "potential_anomalies",
    )


def rule_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the track hint and the stored speed/course anomaly events disagree."""
    cleaned = cleaned_reports(spark, tables_dir, reuse=True, columns=T.TRACK_INPUT)
    at = run_time()
    hinted = (
        T.build_vessel_tracks(cleaned, at).filter(F.col("has_potential_anomaly"))
        .select("mmsi", "position_timestamp").distinct()
    )
    events = (
        A.detect_anomalies(cleaned, at).filter(F.col("anomaly_type").isin("high_speed", "cog_jump"))
        .select("mmsi", "position_timestamp").distinct()
    )
    track_only = hinted.join(events, ["mmsi", "position_timestamp"], "left_anti").withColumn("side", F.lit("track_only"))
    anomaly_only = events.join(hinted, ["mmsi", "position_timestamp"], "left_anti").withColumn("side", F.lit("anomaly_only"))
    return track_only.unionByName(anomaly_only)


# ---------------------------------------------------------------- vessels


def vessel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity, dimensions, cargo and last-seen time per vessel from its newest cleaned report."""
    return V.vessel_summary(cleaned_reports(spark, tables_dir))


def latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tracked vessel's newest track position."""
    return V.latest_position(track_table(spark, tables_dir))


def vessels_without_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels with a summary but no track position (all reports flagged or pruned)."""
    cleaned = cleaned_reports(spark, tables_dir, reuse=True)
    latest = V.latest_position(T.build_vessel_tracks(cleaned, run_time()))
    return V.vessels_without_track(cleaned, V.vessel_summary(cleaned), latest)


def vessel_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per vessel: summary, latest track position and anomaly counts by type."""
    cleaned = cleaned_reports(spark, tables_dir, reuse=True)
    at = run_time()
    latest = V.latest_position(T.build_vessel_tracks(cleaned, at))
    return V.vessel_overview(V.vessel_summary(cleaned), latest, A.detect_anomalies(cleaned, at))


def top_reporting_vessels(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k vessels with the most cleaned reports and their share of all cleaned reports."""
    cleaned = cleaned_reports(spark, tables_dir, reuse=True)
    per_vessel = cleaned.groupBy("mmsi").agg(F.count(F.lit(1)).alias("reports"))
    total = cleaned.agg(F.count(F.lit(1)).alias("_total"))
    top = per_vessel.orderBy(F.col("reports").desc(), F.col("mmsi").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("reports").desc(), F.col("mmsi").asc())))
    return ranked.crossJoin(total).select(
        F.col("rank").cast("int"), "mmsi", "reports", (F.col("reports") / F.col("_total")).alias("share")
    )


# ---------------------------------------------------------------- requests and display tracks


def _requests(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def request_argument_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every track and anomaly request with its first argument error (NULL when valid)."""
    return Q.request_argument_errors(_requests(spark, tables_dir, "track_requests"), _requests(spark, tables_dir, "anomaly_requests"))


def _asked_positions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The valid track requests and the display positions of the vessels they name."""
    valid = Q.valid_track_requests(_requests(spark, tables_dir, "track_requests"))
    # Flags depend on a vessel's own reports only, so other vessels need no cleaning.
    vessels = valid.select(F.col("mmsi").alias("MMSI")).distinct()
    asked = raw_reports(spark, tables_dir).join(vessels, "MMSI", "left_semi")
    return valid, cut_lineage(H.positions(C.clean_reports(asked, run_time())))


def request_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid track request, every cleaned report of the vessel inside its inclusive bounds."""
    return H.request_positions(*_asked_positions(spark, tables_dir)).select("request_id", *H.POINT_COLUMNS)


def _earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.earliest_request_positions(*_asked_positions(spark, tables_dir))


def earliest_request_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid track request, its first 5 x max_points in-window reports in track order."""
    return _earliest(spark, tables_dir).select("request_id", "idx", *H.POINT_COLUMNS)


def _display(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.display_tracks(_earliest(spark, tables_dir))


def display_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid track request, the display track: capped, speed-filtered, thinned."""
    return _display(spark, tables_dir)


def vessel_display_track(
    spark: SparkSession, tables_dir: str, mmsi: int | None = None, start: str | None = None, end: str | None = None,
    max_points: int = Q.DEFAULT_MAX_POINTS, max_speed_kph: float = 200.0,
) -> DataFrame:
    """One vessel's display track; by default of the vessel with the most cleaned reports (then the smallest id).

    Takes the same arguments as a track request and raises a ValueError that names the first wrong one.
    """
    use_utc(spark)
    if not max_speed_kph > 0:
        raise ValueError("max_speed_kph must be positive")
    if mmsi is None:
        counts = raw_reports(spark, tables_dir).where(C.is_valid()).groupBy("MMSI").count()
        busiest = counts.orderBy(F.col("count").desc(), "MMSI").first()
        if busiest is not None:
            mmsi = busiest.MMSI
    request = spark.createDataFrame(
        [(0, mmsi, start, end, max_points)], "request_id long, mmsi long, start_time string, end_time string, max_points int"
    )
    error = Q.track_request_errors(request).first().error
    if error:
        raise ValueError(f"{error} is not valid")
    own = C.clean_reports(raw_reports(spark, tables_dir).where(F.col("MMSI") == F.lit(mmsi)), run_time())
    earliest = H.earliest_request_positions(Q.valid_track_requests(request), cut_lineage(H.positions(own)))
    return H.display_tracks(earliest, max_speed_kph).drop("request_id")


def _valid_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.valid_track_requests(_requests(spark, tables_dir, "track_requests")).select("request_id")


def track_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid track request, the map centre of its display track ((0, 0) when empty)."""
    paths = E.track_paths(_display(spark, tables_dir), "request_id")
    return _valid_track_ids(spark, tables_dir).join(paths, "request_id", "left").select(
        "request_id",
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.coalesce("center_lat", F.lit(0.0)).alias("center_lat"),
        F.coalesce("center_lon", F.lit(0.0)).alias("center_lon"),
    )


def track_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid track request, its display track as an ordered list of (lat, lon)."""
    paths = E.track_paths(_display(spark, tables_dir), "request_id")
    joined = _valid_track_ids(spark, tables_dir).join(paths, "request_id", "left")
    empty = F.array().cast(paths.schema["path"].dataType)
    return joined.select("request_id", F.coalesce("path", empty).alias("path"))


def track_geojson_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each display-track point of each valid request as a GeoJSON Point feature."""
    return E.point_features(_display(spark, tables_dir), ["request_id", "idx"])


def track_geojson_collections(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One GeoJSON FeatureCollection per valid track request, written out one per line."""
    coll = E.collections(_display(spark, tables_dir), "request_id", _valid_track_ids(spark, tables_dir))
    path = _out(spark, out_dir, "track_collections")
    coll.write.mode("overwrite").parquet(path)
    stored = scan_table(spark, path)
    E.write_lines(stored, "geojson", path + "_geojson")
    return stored


def speed_outlier_filter(spark: SparkSession, tables_dir: str, max_speed_kph: float = 200.0) -> DataFrame:
    """Every vessel's whole cleaned track without reports unreachable at 200 km/h."""
    return H.speed_outlier_filter(H.positions(cleaned_reports(spark, tables_dir, reuse=True)), max_speed_kph)


def _fleet_thinned(spark: SparkSession, tables_dir: str, max_points: int) -> DataFrame:
    # Ranking reads the walked tracks several times: store them once.
    filtered = cut_lineage(H.speed_outlier_filter(H.positions(cleaned_reports(spark, tables_dir, reuse=True))))
    return H.downsample_tracks(filtered, max_points)


def downsample_fleet_tracks(spark: SparkSession, tables_dir: str, max_points: int = 2000) -> DataFrame:
    """Every vessel's speed-filtered track thinned to at most max_points evenly spaced reports."""
    return _fleet_thinned(spark, tables_dir, max_points)


def fleet_track_paths(spark: SparkSession, tables_dir: str, max_points: int = 2000) -> DataFrame:
    """Per vessel: thinned track as an ordered path, with point count and centre."""
    return E.track_paths(_fleet_thinned(spark, tables_dir, max_points), "mmsi")


def fleet_geojson_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_points: int = 2000) -> DataFrame:
    """One GeoJSON FeatureCollection per vessel's thinned track, written out one per line."""
    coll = E.collections(_fleet_thinned(spark, tables_dir, max_points), "mmsi")
    path = _out(spark, out_dir, "fleet_collections")
    coll.write.mode("overwrite").parquet(path)
    stored = scan_table(spark, path)
    E.write_lines(stored, "geojson", path + "_geojson")
    return stored


def fleet_position_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tracked vessel's latest position as a GeoJSON Point feature."""
    return E.point_features(V.latest_position(track_table(spark, tables_dir)), ["mmsi"])


# ---------------------------------------------------------------- anomaly lookups


def _anomaly_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    valid = Q.valid_anomaly_requests(_requests(spark, tables_dir, "anomaly_requests"))
    # The events feed the ranks, the counts and the pages: store them once.
    return valid, cut_lineage(anomaly_events(spark, tables_dir))


def filter_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid anomaly request, every detected anomaly matching its vessel and since filters."""
    valid, events = _anomaly_inputs(spark, tables_dir)
    matched = L.match_anomalies(valid, events)
    return matched.select("request_id", "mmsi", "position_timestamp", "anomaly_type", "details")


def count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid anomaly request, the number of matching anomalies."""
    valid, events = _anomaly_inputs(spark, tables_dir)
    return L.count_matches(valid, events)


def list_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid anomaly request, its requested page of matches, newest first."""
    valid, events = _anomaly_inputs(spark, tables_dir)
    rows, _ = L.page_of(valid, events)
    return rows.select("request_id", "rank", "mmsi", "position_timestamp", "anomaly_type", "details")


def anomaly_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid anomaly request, the response envelope: page rows, count, limit, page and total."""
    valid, events = _anomaly_inputs(spark, tables_dir)
    page, totals = L.page_of(valid, events)
    item = F.struct("mmsi", "position_timestamp", "anomaly_type", "details", "created_at")
    data = page.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct(F.col("rank").alias("r"), item.alias("e")))).alias("_p"))
    out = valid.join(data, "request_id", "left").join(totals, "request_id", "left")
    items = F.transform(F.col("_p"), lambda p: p["e"])
    empty = F.array().cast(page.select(F.array(item).alias("a")).schema["a"].dataType)
    arr = F.coalesce(items, empty)
    return out.select(
        "request_id", arr.alias("data"), F.size(arr).cast("int").alias("count"),
        F.col("page_size").alias("limit"), "page", "total",
    )


# ---------------------------------------------------------------- deliveries


def file_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per announced file: rows delivered, valid and flagged rows, and the time range they cover."""
    use_utc(spark)
    feeds = spark.read.parquet(table_path(tables_dir, "feed_files"))
    raw = raw_reports(spark, tables_dir)
    delivered = raw.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
    cleaned = C.clean_reports(raw, run_time(), keep=("source_file",))
    per_file = cleaned.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count("flag_reason").alias("flagged_rows"),
        F.min("base_datetime").alias("first_report"),
        F.max("base_datetime").alias("last_report"),
    )
    out = feeds.join(delivered, "file_name", "left").join(per_file, "file_name", "left")
    return out.select(
        "file_name", "feed", "landed_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["rows", "valid_rows", "flagged_rows"]],
        "first_report", "last_report",
    )


# ---------------------------------------------------------------- loading and refresh



def _feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, "feed_files"))


def _delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    from .sources.reports import read_reports

    return read_reports(spark, table_path(tables_dir, "ais_reports"))


def ingest_feed_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None, at: dt.datetime | None = None) -> DataFrame:
    """Load every arrived feed file into the raw table; report loaded or skipped per announced file."""
    base = _out(spark, out_dir, "ingest")
    return I.ingest_files(
        _delivered(spark, tables_dir), _feeds(spark, tables_dir),
        os.path.join(base, "raw"), os.path.join(base, "manifest"), run_time(at),
    )


def refresh_all(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, at: dt.datetime | None = None, stages: str = "all"
) -> DataFrame:
    """Rebuild raw, cleaned, track and anomaly tables and the anomaly view; return the eight checks.

    ``warehouse`` is the folder that keeps the tables from call to call, so the
    stages can run apart; without it every call starts a new one.
    """
    warehouse = warehouse or _out(spark, None, "warehouse")
    return P.refresh(spark, _delivered(spark, tables_dir), _feeds(spark, tables_dir), warehouse, run_time(at), stages)


def answer_stored_requests(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, request_id: int | None = None
) -> DataFrame:
    """Answer all track and anomaly requests, or one, from the tables of the last refresh.

    ``warehouse`` is the folder that :func:`refresh_all` filled; without it the tables are built first.
    """
    warehouse = warehouse or _refreshed(spark, tables_dir)
    requests = [_requests(spark, tables_dir, name) for name in ("track_requests", "anomaly_requests")]
    stored = [current_version(spark, warehouse, name) for name in ("cleaned", "tracks", "anomalies")]
    return answer_requests(*requests, *stored, request_id, current_version(spark, warehouse, "event_index"))


def withdraw_feed_files(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, files: list[str] | None = None
) -> DataFrame:
    """Take faulty files, by default the newest delivered one, back out of all stored tables; returns the tracks."""
    warehouse = warehouse or _refreshed(spark, tables_dir)
    files = last_arrived(_feeds(spark, tables_dir), _delivered(spark, tables_dir)) if files is None else files
    return withdraw_files(spark, warehouse, files, run_time())


def _refreshed(spark: SparkSession, tables_dir: str) -> str:
    warehouse = _out(spark, None, "warehouse")
    refresh_all(spark, tables_dir, warehouse)
    return warehouse


# ---------------------------------------------------------------- activity reports


def vessel_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel and UTC day: cleaned and trusted reports, flagged share, first and last report time.

    Shows how much of each vessel's daily reporting reaches its track.
    """
    cleaned = cleaned_reports(spark, tables_dir)
    return (
        cleaned.groupBy("mmsi", F.to_date("base_datetime").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_if(F.col("flag_reason").isNull()).cast("long").alias("trusted_reports"),
            F.min("base_datetime").alias("first_report"),
            F.max("base_datetime").alias("last_report"),
        )
        .withColumn("flagged_share", 1 - F.col("trusted_reports") / F.col("reports"))
    )


def feed_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and landing day: delivered files and valid reports, and how late reports landed.

    Delay is the time from a report's own timestamp to its file's landing
    time, in hours: the median (approximate, from a mergeable sketch) and the
    maximum.  Watches late deliveries per feed.
    """
    feeds = _feeds(spark, tables_dir)
    cleaned = C.clean_reports(raw_reports(spark, tables_dir), run_time(), keep=("source_file",))
    landed = feeds.select(F.col("file_name").alias("source_file"), "feed", "landed_at")
    delay_h = F.timestamp_diff(
        "SECOND", F.col("base_datetime"), F.col("landed_at").cast("timestamp_ntz")
    ) / 3600.0
    joined = cleaned.join(F.broadcast(landed), "source_file", "inner")
    return joined.groupBy("feed", F.to_date("landed_at").alias("landing_day")).agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("reports"),
        F.percentile_approx(delay_h, 0.5, 10000).alias("median_delay_hours"),
        F.max(delay_h).alias("max_delay_hours"),
    )


def track_gaps(spark: SparkSession, tables_dir: str, hours: float = 24) -> DataFrame:
    """Per vessel, each interval without trusted reports longer than ``hours``: start, end and length."""
    trusted = T.trusted_positions(cleaned_reports(spark, tables_dir)).select("mmsi", "base_datetime").distinct()
    times = with_previous(trusted, ["base_datetime"], ["base_datetime"])
    length = micros_between(F.col("prev_base_datetime"), F.col("base_datetime")) / F.lit(3.6e9)
    return times.select(
        "mmsi", F.col("prev_base_datetime").alias("gap_start"), F.col("base_datetime").alias("gap_end"), length.alias("gap_hours")
    ).where(F.col("gap_hours") > hours)


def traffic_density(spark: SparkSession, tables_dir: str, cells_per_degree: int = 10) -> DataFrame:
    """Reports and vessels per UTC day and map cell, without reports at position zero.

    A vessel's reports at one instant count once per cell, so repeated rows and resent files change nothing.
    """
    placed = Y.placed_reports(cleaned_reports(spark, tables_dir))
    east = F.when(F.col("lon") == 180, F.lit(-180)).otherwise(F.col("lon"))
    cells = placed.select(
        F.to_date("base_datetime").alias("day"),
        F.floor(F.col("lat") * cells_per_degree).cast("int").alias("cell_lat"),
        F.floor(east * cells_per_degree).cast("int").alias("cell_lon"),
        "mmsi",
        "base_datetime",
    )
    cell = ["day", "cell_lat", "cell_lon"]
    per_vessel = cells.distinct().groupBy(*cell, "mmsi").agg(F.count(F.lit(1)).alias("reports"))
    return per_vessel.groupBy(*cell).agg(F.sum("reports").alias("reports"), F.count(F.lit(1)).alias("vessels"))


def vessel_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and how long each vessel lay still."""
    return Y.vessel_stops(cleaned_reports(spark, tables_dir, reuse=True))


def build_vessel_registry(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Names, IMO numbers, call signs and types each vessel id reported, with their times; stored as a table."""
    path = _out(spark, out_dir, "registry")
    materialize(Y.vessel_registry(cleaned_reports(spark, tables_dir)), path, "valid_from")
    return scan_table(spark, path)


def vessel_encounters(spark: SparkSession, tables_dir: str, distance_km: float = 1.0, seconds: float = 300) -> DataFrame:
    """Pairs of vessels that came close to each other at about the same time."""
    return Y.vessel_encounters(cleaned_reports(spark, tables_dir), distance_km, seconds)

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from wakeline import jobs
from wakeline.operators import anomalies as A
from wakeline.operators import sql_statements as R
from wakeline.operators import tracks as T

from .compare import assert_same_rows
from .duckdb_views import connect

AT = dt.datetime(2026, 6, 1, 12, 0, 0, tzinfo=dt.timezone.utc)

TRACK_COLS = [
    "mmsi", "vessel_name", "imo", "vessel_type", "position_timestamp", "lat", "lon", "position_sequence",
    "sog", "cog", "heading", "prev_position_timestamp", "hours_since_prev_position", "distance_km_from_prev",
    "calculated_speed_knots", "course_change_degrees", "speed_difference_knots", "cumulative_distance_km",
    "total_positions_in_track", "avg_speed_last_5_positions", "track_continuity", "movement_classification",
    "position_quality_score", "running_track_quality_score", "has_potential_anomaly",
]


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


# Small targets force the heavy-vessel split; a huge one keeps every vessel whole.
@pytest.mark.parametrize("target_rows", [25, 10_000_000])
def test_anomalies_match_sql(spark, sf01, target_rows):
    cleaned = jobs.cleaned_reports(spark, sf01, AT)
    got = A.anomaly_events_flat(A.detect_anomalies(cleaned, AT, target_rows)).toPandas()
    want = connect(sf01).execute(R.anomaly_events()).df()
    cols = ["mmsi", "position_timestamp", "anomaly_type", "sog", "diff", "cur_cog", "prev_cog", "count"]
    assert_same_rows(got, want, cols)


def _cleaned(spark, rows):
    """Cleaned-table rows for one made-up vessel: (time, lat, lon, sog, cog)."""
    data = [
        (366000001, t, float(lat), float(lon), float(sog), None if cog is None else float(cog), 0, "v", "IMO9000001", 70)
        for t, lat, lon, sog, cog in rows
    ]
    df = spark.createDataFrame(
        data,
        "mmsi long, base_datetime timestamp_ntz, lat double, lon double, sog double, cog double, heading int,"
        " vessel_name string, imo string, vessel_type int",
    )
    return df.select(
        "mmsi", "base_datetime",
        F.col("lat").cast("decimal(10,6)").alias("lat"), F.col("lon").cast("decimal(10,6)").alias("lon"),
        F.col("sog").cast("decimal(5,2)").alias("sog"), F.col("cog").cast("decimal(5,2)").alias("cog"),
        "heading", "vessel_name", "imo", "vessel_type", F.lit(None).cast("string").alias("flag_reason"),
    )


def test_long_gap_row_is_pruned_but_still_counts(spark):
    t0 = dt.datetime(2020, 1, 1)
    h = dt.timedelta(hours=1)
    cleaned = _cleaned(spark, [(t0, 0, 10, 6, 0), (t0 + h, 0, 10.1, 6, 0), (t0 + 81 * h, 0, 10.2, 6, 0), (t0 + 82 * h, 0, 10.3, 6, 0)])
    rows = sorted(T.build_vessel_tracks(cleaned, AT).collect(), key=lambda r: r.position_sequence)
    assert [r.position_sequence for r in rows] == [1, 2, 4]
    got = [(r.calculated_speed_knots, r.cumulative_distance_km, r.avg_speed_last_5_positions, r.position_quality_score,
            r.running_track_quality_score) for r in rows]
    want = [(None, 0.0, 0.0, 0.8, 0.8), (6.010774, 11.131949, 3.005387, 1.0, 0.9), (6.010774, 33.395847, 3.005387, 1.0, 0.8)]
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert (a is None and b is None) or abs(a - b) < 1e-5, (g, w)
    pruned = T.gap_pruned_positions(cleaned).collect()
    assert [(r.position_sequence, r.hours_since_prev_position) for r in pruned] == [(3, 80.0)]


@pytest.mark.parametrize("target_rows", [1, 1000])
def test_cog_jump_boundaries(spark, target_rows):
    t0 = dt.datetime(2020, 1, 1)
    s = dt.timedelta(seconds=1)
    rows = [
        (t0, 0, 0, 1, 350), (t0 + 60 * s, 0, 0, 1, 10),                # 20 degrees the short way: no event
        (t0 + 1000 * s, 0, 0, 1, 0), (t0 + 1060 * s, 0, 0, 1, 90),     # exactly 90: no event
        (t0 + 2000 * s, 0, 0, 1, 0), (t0 + 2060 * s, 0, 0, 1, 90.01),  # event
        (t0 + 3000 * s, 0, 0, 1, 0), (t0 + 3300 * s, 0, 0, 1, 180),    # 300 s apart: event
        (t0 + 4000 * s, 0, 0, 1, 0), (t0 + 4301 * s, 0, 0, 1, 180),    # 301 s apart: no event
        (t0 + 5000 * s, 0, 0, 1, 0), (t0 + 5060 * s, 0, 0, 1, None), (t0 + 5120 * s, 0, 0, 1, 180),  # NULL between
    ]
    got = sorted((r.position_timestamp, float(r.diff)) for r in A.cog_jump_events(_cleaned(spark, rows), target_rows=target_rows).collect())
    assert got == [(t0 + 2060 * s, 90.01), (t0 + 3300 * s, 180.0)]


def test_known_distance_vectors(spark):
    from wakeline.functions.geo import haversine_km, mercator_km

    cases = [((0, 10), (0, 11), 111.319491, 111.194927), ((60, 10), (60, 11), 111.319491, 55.596934),
             ((40, -74), (41, -74), 146.399384, 111.194927), ((0, 179.5), (0, -179.5), 39963.697195, 111.194927)]
    df = spark.createDataFrame([tuple(map(float, (*a, *b))) for a, b, _, _ in cases], "la1 double, lo1 double, la2 double, lo2 double")
    out = df.select(mercator_km("la1", "lo1", "la2", "lo2").alias("m"), haversine_km("la1", "lo1", "la2", "lo2").alias("h")).collect()
    for r, (_, _, m, h) in zip(out, cases):
        assert abs(r.m - m) < 1e-5 and abs(r.h - h) < 1e-5
    pole = spark.createDataFrame([(90.0, 0.0, 89.0, 0.0), (-90.0, 0.0, -89.0, 0.0)], "la1 double, lo1 double, la2 double, lo2 double")
    assert [r.m for r in pole.select(mercator_km("la1", "lo1", "la2", "lo2").alias("m")).collect()] == [None, None]


def test_details_json_payloads(spark, sf01):
    ev = jobs.anomaly_events(spark, sf01, AT).select("anomaly_type", "details").collect()
    keys = {"high_speed": ["sog"], "cog_jump": ["diff", "cur_cog", "prev_cog"], "duplicate_mmsi_timestamp": ["count"]}
    for r in ev:
        assert list(json.loads(r.details)) == keys[r.anomaly_type]


@pytest.mark.parametrize("target_rows", [9, 10_000_000])
def test_seeded_tracks_continue_exactly(spark, sf01, target_rows):
    cleaned = jobs.cleaned_reports(spark, sf01, AT)
    cut = dt.datetime(2026, 5, 15)
    before = T.track_rows(cleaned.filter(F.col("base_datetime") < cut), AT, target_rows)
    seed = T.track_seed(before)
    after = T.track_rows(cleaned.filter(F.col("base_datetime") >= cut), AT, target_rows, seed=seed)
    whole = T.track_rows(cleaned, AT, target_rows)
    cols = TRACK_COLS + ["gap_us"]
    assert_same_rows(before.unionByName(after).toPandas(), whole.toPandas(), cols, rel=1e-9, abs_=1e-6)


def test_gap_labels_at_exact_boundaries(spark):
    t0 = dt.datetime(2020, 1, 1)
    gaps_h = [0.5, 2, 6, 24, 24.001, 0.25]
    times, t = [t0], t0
    for g in gaps_h:
        t = t + dt.timedelta(hours=g)
        times.append(t)
    rows = [(ts, 0, 10 + 0.001 * i, 1, 0) for i, ts in enumerate(times)]
    got = sorted(T.build_vessel_tracks(_cleaned(spark, rows), AT).collect(), key=lambda r: r.position_sequence)
    assert [r.track_continuity for r in got] == [
        "first_position", "high_frequency", "normal_frequency", "low_frequency", "daily_report", "large_gap", "high_frequency",
    ]
    # Quality: first 0.8; gap <= 2 h with a distance 1.0; <= 6 h 0.9; over 24 h 0.4; else 0.7.
    assert [r.position_quality_score for r in got] == [0.8, 1.0, 1.0, 0.9, 0.7, 0.4, 1.0]
    assert got[5].calculated_speed_knots is None and got[5].movement_classification == "stationary_or_gap"

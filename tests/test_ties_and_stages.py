"""Ties at one time and place, pages past the end, separate refresh stages, and late files."""

import datetime as dt
import os

from wakeline import jobs
from wakeline.operators import vessels
from wakeline.operators.tracks import build_vessel_tracks

from .test_cleaning import AT, raw_rows


def test_newest_report_is_chosen_by_course_before_speed(spark):
    rows = [(366000001, dt.datetime(2026, 5, 1), 1.0, 2.0, sog, cog, 0) for sog, cog in ((1.0, 9.0), (5.0, 3.0))]
    tracks = spark.createDataFrame(
        rows, "mmsi long, position_timestamp timestamp_ntz, lat double, lon double, sog double, cog double, heading int"
    )
    assert vessels.latest_position(tracks).first().cog == 3.0


def test_running_values_of_one_instant_follow_the_rank(spark):
    # One instant spelled in different ways, so the reports are no duplicates but tie in time.
    times = ["2026-05-01T00:00:00", "2026-05-01 00:00:00", "2026-05-01T00:00:00Z", "2026-05-01T05:30:00+05:30"]
    rows = [dict(BaseDateTime=t, LAT=10.0 + i) for i, t in enumerate(times)]
    for given in (rows, rows[::-1]):
        tracks = build_vessel_tracks(jobs.C.clean_reports(raw_rows(spark, given), AT), AT, target_rows=2)
        got = tracks.orderBy("position_sequence").collect()
        assert [float(r.lat) for r in got] == [10.0, 11.0, 12.0, 13.0]
        legs = [r.distance_km_from_prev or 0 for r in got]
        assert all(abs(r.cumulative_distance_km - sum(legs[: i + 1])) < 1e-9 for i, r in enumerate(got))


def test_refresh_stages_run_apart(spark, data_root, tmp_path):
    tables, warehouse = os.path.join(data_root, "sf0.001"), str(tmp_path / "warehouse")
    before = jobs.refresh_all(spark, tables, warehouse, AT, stages="raw").collect()
    assert len(before) == 8 and all(r.table_rows == 0 for r in before)
    later = spark.newSession()
    derived = jobs.refresh_all(later, tables, warehouse, AT, stages="derived").collect()
    whole = jobs.refresh_all(spark, tables, None, AT).collect()
    assert sorted(derived) == sorted(whole)
    assert all(r.failures == 0 and r.table_rows > 0 for r in whole)

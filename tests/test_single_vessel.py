"""One vessel's display track on demand, against the same request in the request table."""

import os

import pytest

from wakeline import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_track_equals_the_tables_answer_and_centres_are_zero_without_points(spark, tables):
    tracks = {}
    for row in jobs.display_tracks(spark, tables).orderBy("request_id", "idx").collect():
        tracks.setdefault(row.request_id, []).append(tuple(row)[1:])
    longest = max(tracks, key=lambda i: (len(tracks[i]), -i))
    asked = spark.read.parquet(f"{tables}/track_requests.parquet").where(f"request_id = {longest}").first()
    got = jobs.vessel_display_track(spark, tables, asked.mmsi, asked.start_time, asked.end_time, asked.max_points or 2000)
    assert got.columns == ["idx", "timestamp", "lat", "lon", "sog", "cog", "heading"]
    assert [tuple(r) for r in got.orderBy("idx").collect()] == tracks[longest]

    centres = jobs.track_center(spark, tables).collect()
    empty = [r for r in centres if r.request_id not in tracks]
    assert empty and all((r.points, r.center_lat, r.center_lon) == (0, 0.0, 0.0) for r in empty)
    assert all(r.points == len(tracks[r.request_id]) for r in centres if r.request_id in tracks)


@pytest.mark.parametrize(
    "arguments,name",
    [({"max_points": 0}, "max_points"), ({"mmsi": 12}, "mmsi"), ({"start": "yesterday"}, "time"), ({"max_speed_kph": 0}, "max_speed_kph")],
)
def test_wrong_arguments_are_named(spark, tables, arguments, name):
    with pytest.raises(ValueError, match=name):
        jobs.vessel_display_track(spark, tables, **{"mmsi": 219000001, **arguments})


def test_unknown_vessels_and_reversed_bounds_have_no_track(spark, tables):
    assert jobs.vessel_display_track(spark, tables, 999999998).count() == 0
    assert jobs.vessel_display_track(spark, tables, start="2026-05-20", end="2026-05-10").count() == 0

"""GeoJSON and path exports of a small worked example."""

import datetime as dt
import json

from wakeline.operators import export


def test_exports_keep_order_nulls_and_empty_tracks(spark):
    at = dt.datetime(2026, 5, 1, 10, 0, 0)
    points = spark.createDataFrame(
        [(1, 1, at + dt.timedelta(seconds=90, milliseconds=500), 12.0, -30.0, None, 45.5, None), (1, 0, at, 10.0, -20.0, 7.5, None, 90)],
        "request_id long, idx int, timestamp timestamp_ntz, lat double, lon double, sog double, cog double, heading int",
    )
    features = {r.idx: json.loads(r.feature) for r in export.point_features(points, ["request_id", "idx"]).collect()}
    assert features[0] == {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [-20.0, 10.0]},
        "properties": {"timestamp": "2026-05-01T10:00:00", "sog": 7.5, "cog": None, "heading": 90},
    }
    requests = spark.createDataFrame([(1,), (2,)], "request_id long")
    collections = {r.request_id: json.loads(r.geojson) for r in export.collections(points, "request_id", requests).collect()}
    assert collections == {
        1: {"type": "FeatureCollection", "features": [features[0], features[1]]},
        2: {"type": "FeatureCollection", "features": []},
    }
    (path,) = export.track_paths(points, "request_id").collect()
    assert (path.points, path.center_lat, path.center_lon) == (2, 11.0, -25.0)
    assert [tuple(p) for p in path.path] == [(10.0, -20.0), (12.0, -30.0)]

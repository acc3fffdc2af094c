import datetime as dt
import itertools
import json
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wakeline import jobs
from wakeline.operators import requests as Q

AT = dt.datetime(2026, 6, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
ORDER = ["timestamp", "lat", "lon", "cog", "sog", "heading"]


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def reachable(a, b, max_kph=200.0):
    """Whether a vessel at report ``a`` can be at the later report ``b``."""
    hours = (b["timestamp"] - a["timestamp"]) / dt.timedelta(hours=1)
    u, v = (
        np.array([math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)])
        for la, lo in ((math.radians(float(r["lat"])), math.radians(float(r["lon"]))) for r in (a, b))
    )
    return hours > 0 and 2 * 6371.0 * math.asin(min(1.0, np.linalg.norm(u - v) / 2)) <= max_kph * hours


def plausible(rows):
    """From the first report on, always the next one that is reachable."""
    rest = iter(rows)
    chain = list(itertools.islice(rest, 1))
    while (following := next((r for r in rest if reachable(chain[-1], r)), None)) is not None:
        chain.append(following)
    return chain


def evenly(n, most):
    """Places kept of ``n``: every k-th and the last, cut to ``most``."""
    every = -(-n // most)
    return [i for i in range(n) if i % every == 0 or i == n - 1][:most]


def _sort_key(r):
    return tuple((r[c] is None, r[c] if r[c] is not None else 0) for c in ORDER)


def test_request_errors(spark):
    # Requests made up for the test, one per argument rule.
    tr = spark.createDataFrame(
        [(1, 366000001, None, None, None), (2, 366000001, None, None, 0), (3, 12345, None, None, 10),
         (4, 366000001, "yesterday", None, 10), (5, 366000001, "2026-05-01", "2026-05-01T10:00Z", 10001),
         (6, -5, "2026-13-01T00:00:00", None, 5), (7, 366000001, "2026-05-02T00:00:00+05:30", "2026-05-01", 10),
         (8, 366000001, "", None, 10)],
        "request_id long, mmsi long, start_time string, end_time string, max_points int",
    )
    ar = spark.createDataFrame(
        [(11, None, None, None, None), (12, None, None, 501, 0), (13, None, None, 10, -2),
         (14, 99, "now", 10, 1), (15, None, "05/03/2026", 10, 1), (16, 366000001, "2026-05-01 10:00:00Z", 500, 9)],
        "request_id long, mmsi long, since string, page_size int, page int",
    )
    got = {r.request_id: r.error for r in Q.request_argument_errors(tr, ar).collect()}
    assert got == {1: None, 2: "max_points", 3: "mmsi", 4: "time", 5: "max_points", 6: "mmsi", 7: None, 8: "time",
                   11: None, 12: "page_size", 13: "page", 14: "mmsi", 15: "time", 16: None}
    v = {r.request_id: r for r in Q.valid_track_requests(tr).collect()}
    assert v[7].start_ts == dt.datetime(2026, 5, 1, 18, 30) and v[7].end_ts == dt.datetime(2026, 5, 1)
    assert v[1].max_points == 2000


def test_anomaly_pages_match_brute_force(spark, sf01):
    ev = jobs.anomaly_events(spark, sf01, AT).toPandas()
    valid = Q.valid_anomaly_requests(spark.read.parquet(os.path.join(sf01, "anomaly_requests.parquet"))).toPandas()
    totals = {r.request_id: r.total for r in jobs.count_anomalies(spark, sf01).collect()}
    filtered = {r.request_id: r.n for r in jobs.filter_anomalies(spark, sf01).groupBy("request_id").agg(F.count("*").alias("n")).collect()}
    envelope = {r.request_id: (r["count"], r.total, r.limit, r.page) for r in jobs.anomaly_page(spark, sf01).collect()}
    got = {}
    for r in jobs.list_anomalies(spark, sf01).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.position_timestamp, r.mmsi, r.anomaly_type, r.details))
    for req in valid.to_dict("records"):
        m = ev
        if not pd.isna(req["mmsi"]):
            m = m[m.mmsi == req["mmsi"]]
        if not pd.isna(req["since_ts"]):
            m = m[m.position_timestamp >= req["since_ts"]]
        m = m.assign(_k=[tuple(sorted(json.loads(d).items())) for d in m.details])
        recs = sorted(m.to_dict("records"), key=lambda x: (-x["position_timestamp"].value, x["mmsi"], x["anomaly_type"], x["_k"]))
        lo = (req["page"] - 1) * req["page_size"]
        page = recs[lo: lo + req["page_size"]]
        want = [(i + 1, x["position_timestamp"].to_pydatetime(), x["mmsi"], x["anomaly_type"]) for i, x in enumerate(page)]
        have = [(a, b, c, d) for a, b, c, d, _ in sorted(got.get(req["request_id"], []))]
        assert have == want, req["request_id"]
        assert totals[req["request_id"]] == len(recs) == filtered.get(req["request_id"], 0)
        assert envelope[req["request_id"]] == (len(page), len(recs), req["page_size"], req["page"])

"""Stops, encounters and the vessel registry: worked examples, and plain loops over made-up reports."""

import datetime as dt
import math
import random
from itertools import combinations

import pytest

from wakeline.operators import voyages
from wakeline.operators.cleaning import clean_reports

from .test_cleaning import AT, raw_rows

DAY = dt.datetime(2026, 5, 1)


def at(minutes: float) -> str:
    return (DAY + dt.timedelta(minutes=minutes)).isoformat()


@pytest.mark.parametrize("target_rows", [2, 1_000_000])
def test_a_stop_runs_from_the_report_before_its_first_slow_leg(spark, target_rows):
    places = [(0, 10.0), (60, 11.0), (120, 11.001), (180, 11.002), (240, 12.0), (300, 12.0), (300.5, 12.0)]
    places.append((300.5 + 25 * 60, 12.0))  # a gap of over a day ends the stop
    rows = [dict(BaseDateTime=at(m), LAT=lat) for m, lat in places]
    rows.append(dict(BaseDateTime=at(300) + "Z", LAT=12.0))  # the same instant, spelled otherwise
    got = voyages.vessel_stops(clean_reports(raw_rows(spark, rows), AT), target_rows).orderBy("started_at").collect()
    minutes = [((r.started_at - DAY).total_seconds() / 60, (r.ended_at - DAY).total_seconds() / 60, r.reports) for r in got]
    assert minutes == [(60, 180, 2), (240, 300.5, 2)]
    assert got[0].hours == 2 and got[0].center_lat == pytest.approx(11.0015) and got[0].center_lon == 20


@pytest.mark.parametrize("target_rows", [2, 1_000_000])
def test_a_value_that_returns_is_a_new_version(spark, target_rows):
    names = ["Alpha", " alpha ", None, "Beta", "Beta", "Alpha"]
    rows = [dict(BaseDateTime=at(m), VesselName=name, CallSign=None) for m, name in enumerate(names)]
    got = voyages.vessel_registry(clean_reports(raw_rows(spark, rows), AT), target_rows).collect()
    time = lambda m: DAY + dt.timedelta(minutes=m)
    versions = sorted((r.version, r.value.lower(), r.valid_from, r.valid_to, r.reports) for r in got if r.attribute == "vessel_name")
    assert versions == [(1, "alpha", time(0), time(3), 2), (2, "beta", time(3), time(5), 2), (3, "alpha", time(5), None, 1)]
    assert {(r.attribute, r.value, r.reports) for r in got if r.attribute != "vessel_name"} == {("imo", "IMO9000001", 6), ("vessel_type", "70", 6)}


def test_days_without_a_change_are_one_row_each_when_versions_are_found(spark, monkeypatch):
    names = {0: "Alpha", 1: "Alpha", 2: "Alpha", 3: "Beta"}
    rows = [dict(BaseDateTime=at(day * 1440 + m), VesselName=name) for day, name in names.items() for m in range(30)]
    rows.append(dict(BaseDateTime=at(3 * 1440 + 40), VesselName="Alpha"))
    put_in_order, find = [], voyages.with_previous
    monkeypatch.setattr(voyages, "with_previous", lambda df, *a, **k: put_in_order.append(df) or find(df, *a, **k))
    got = voyages.vessel_registry(clean_reports(raw_rows(spark, rows), AT)).where("attribute = 'vessel_name'").collect()
    assert put_in_order[0].where("of.attribute = 'vessel_name'").count() == 3 + 31
    time = lambda m: DAY + dt.timedelta(minutes=m)
    assert sorted((r.version, r.value, r.valid_from, r.valid_to, r.reports) for r in got) == [
        (1, "alpha", time(0), time(4320), 90), (2, "beta", time(4320), time(4360), 30), (3, "alpha", time(4360), None, 1),
    ]


def _km(a, b):
    p, q = math.radians(a[2]), math.radians(b[2])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
    return 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def test_encounters_equal_a_comparison_of_all_reports(spark):
    rng = random.Random(5)
    reports = set()
    for lat, lon in ((10.0, 20.0), (0.01, 179.999), (89.995, 0.0), (-45.0, -179.999)):
        for _ in range(60):
            east = rng.uniform(-180, 180) if lat > 89 else (lon + rng.uniform(-0.02, 0.02) + 180) % 360 - 180
            second = rng.randrange(86_000, 88_000)  # around midnight
            reports.add((366000001 + rng.randrange(6), second, round(lat + rng.uniform(-0.004, 0.004), 5), round(east, 5)))
    rows = [dict(MMSI=m, BaseDateTime=at(s / 60), LAT=lat, LON=lon) for m, s, lat, lon in reports]
    want = {}
    for a, b in combinations(sorted(reports), 2):
        if a[0] != b[0] and abs(a[1] - b[1]) <= 300 and _km(a, b) <= 1:
            want.setdefault((a[0], b[0]), []).append((_km(a, b), a[1], b[1]))
    got = voyages.vessel_encounters(clean_reports(raw_rows(spark, rows + rows[:50]), AT)).collect()
    second = lambda t: (t - DAY).total_seconds()
    assert len(want) == 15
    assert {(r.mmsi_a, r.mmsi_b): (r.contacts, second(r.first_at), second(r.last_at)) for r in got} == {
        pair: (len(c), min(min(x[1:]) for x in c), max(max(x[1:]) for x in c)) for pair, c in want.items()
    }
    assert all(r.closest_km == pytest.approx(min(want[r.mmsi_a, r.mmsi_b])[0]) for r in got)

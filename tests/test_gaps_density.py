"""Gaps in reporting and traffic per map cell, on a few reports with known answers."""

import datetime as dt

from wakeline import jobs

from .test_cleaning import AT, raw_rows


def _cleaned(monkeypatch, spark, rows):
    cleaned = jobs.C.clean_reports(raw_rows(spark, rows), AT)
    monkeypatch.setattr(jobs, "cleaned_reports", lambda *_, **__: cleaned)


def test_gaps_are_longer_than_the_threshold(monkeypatch, spark):
    times = ["2026-05-01T00:00:00", "2026-05-02T00:00:00", "2026-05-02T00:00:00Z", "2026-05-03T06:00:00"]
    _cleaned(monkeypatch, spark, [dict(BaseDateTime=t) for t in times])
    rows = jobs.track_gaps(spark, "").collect()
    assert [tuple(r) for r in rows] == [(366000001, dt.datetime(2026, 5, 2), dt.datetime(2026, 5, 3, 6), 30.0)]


def test_cells_are_rounded_down_and_repeats_count_once(monkeypatch, spark):
    rows = [dict(LAT=-0.05, LON=180.0), dict(LAT=-0.05, LON=180.0), dict(MMSI=366000002, LAT=-0.01, LON=-180.0), dict(LAT=0.0, LON=0.0)]
    _cleaned(monkeypatch, spark, rows)
    assert [tuple(r) for r in jobs.traffic_density(spark, "").collect()] == [(dt.date(2020, 1, 1), -1, -1800, 2, 2)]

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline import jobs
from wakeline.operators import cleaning as C
from wakeline.operators import sql_statements as R
from wakeline.schemas import RAW_REPORT_SCHEMA
from wakeline.sources.reports import normalize_missing

from .compare import assert_same_rows
from .duckdb_views import connect

AT = dt.datetime(2026, 6, 1, 12, 0, 0, tzinfo=dt.timezone.utc)

COLUMNS = [
    "mmsi", "base_datetime", "lat", "lon", "sog", "cog", "heading", "vessel_name", "call_sign", "imo",
    "vessel_type", "status", "length", "width", "draft", "cargo", "transceiver_class", "flag_reason",
    "duplicate_count",
]


def raw_rows(spark, rows):
    """Raw reports from dicts; unspecified fields take an ordinary, complete value.

    The vessels, names and identifiers are made up for the test.
    """
    base = dict(
        MMSI=366000001, BaseDateTime="2020-01-01T00:00:00", LAT=10.0, LON=20.0, SOG=5.0, COG=90.0,
        Heading=90.0, VesselName="Vessel 1", IMO="IMO9000001", CallSign="WD1", VesselType=70.0,
        Status=0.0, Length=100.0, Width=20.0, Draft=5.0, Cargo=70.0, TransceiverClass="A",
    )
    data = [tuple({**base, **r}[f.name] for f in RAW_REPORT_SCHEMA.fields) + ("f.csv",) for r in rows]
    schema = T.StructType(RAW_REPORT_SCHEMA.fields + [T.StructField("source_file", T.StringType())])
    return normalize_missing(spark.createDataFrame(data, schema))


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_cleaned_matches_sql(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    got = jobs.cleaned_reports(spark, tables, AT).toPandas()
    want = connect(tables).execute(R.cleaned_reports()).df()
    assert_same_rows(got, want, COLUMNS)
    lp = got["location_point"].map(lambda p: (p["lon"], p["lat"]))
    assert set(lp) == set(zip(want["point_lon"], want["point_lat"]))


def test_odd_tables_split_into_clean_and_rejected(spark, data_root):
    tables = os.path.join(data_root, "odd")
    raw = jobs.raw_reports(spark, tables)
    cleaned = C.clean_reports(raw, AT)
    rejected = C.rejected_reports(raw)
    assert cleaned.count() + rejected.count() == raw.count()
    assert rejected.filter(F.col("reason").isNull()).count() == 0


def test_validation_bounds(spark):
    raw = raw_rows(spark, [
        dict(MMSI=99999999), dict(MMSI=100000000), dict(MMSI=999999999), dict(MMSI=1000000000),
        dict(LAT=90.0, MMSI=366000010), dict(LAT=90.000001, MMSI=366000011),
        dict(LON=-180.0, MMSI=366000012), dict(LON=-180.000001, MMSI=366000013),
        dict(MMSI=366000014, BaseDateTime="NA"),
    ])
    kept = sorted(r.mmsi for r in C.clean_reports(raw, AT).select("mmsi").collect())
    assert kept == [100000000, 366000010, 366000012, 999999999]
    reasons = dict((r.MMSI, r.reason) for r in C.rejected_reports(raw).collect())
    assert reasons == {
        99999999: "mmsi_range", 1000000000: "mmsi_range", 366000011: "lat_range",
        366000013: "lon_range", 366000014: "time_missing",
    }


def test_flags_and_normalisation(spark):
    raw = raw_rows(spark, [
        # two identical rows at (0, 0) with no draft
        dict(MMSI=366000001, LAT=0.0, LON=0.0, Draft=float("nan")),
        dict(MMSI=366000001, LAT=0.0, LON=0.0, Draft=float("nan")),
        # same time and position, different speed
        dict(MMSI=366000002, SOG=1.0), dict(MMSI=366000002, SOG=2.0),
        # same time, different position
        dict(MMSI=366000003, LAT=1.0), dict(MMSI=366000003, LAT=2.0),
        # one instant spelled two ways: not a duplicate group
        dict(MMSI=366000004, BaseDateTime="2020-01-01T00:00:00"),
        dict(MMSI=366000004, BaseDateTime="2020-01-01T05:30:00+05:30"),
        # blank name, lower-case IMO and cargo 0 become NULL without a flag
        dict(MMSI=366000005, VesselName="   ", IMO="imo1234567", Cargo=0.0, CallSign=" wd5 ",
             TransceiverClass=" B ", Heading=70.5, VesselType=71.5),
    ])
    rows = C.clean_reports(raw, AT).collect()
    by = {}
    for r in rows:
        by.setdefault(r.mmsi, []).append(r)
    assert {r.flag_reason for r in by[366000001]} == {"zero_position,missing_non_critical,exact_duplicate"}
    assert {r.duplicate_count for r in by[366000001]} == {2}
    assert {r.flag_reason for r in by[366000002]} == {"exact_duplicate"}
    assert {r.flag_reason for r in by[366000003]} == {"same_time_diff_position"}
    assert {r.flag_reason for r in by[366000004]} == {None}
    assert {r.base_datetime for r in by[366000004]} == {dt.datetime(2020, 1, 1)}
    (r5,) = by[366000005]
    assert (r5.vessel_name, r5.imo, r5.cargo, r5.flag_reason) == (None, None, None, None)
    assert (r5.call_sign, r5.transceiver_class, r5.heading, r5.vessel_type) == ("WD5", "B", 70, 72)


def test_high_speed_uses_rounded_speed_and_counts_not_available_code(spark):
    from wakeline.operators import anomalies as A

    raw = raw_rows(spark, [dict(MMSI=366000001 + i, SOG=v) for i, v in enumerate([60.0, 60.004, 60.01, 102.3])])
    got = sorted(float(r.sog) for r in A.high_speed_events(C.clean_reports(raw, AT)).collect())
    assert got == [60.01, 102.3]

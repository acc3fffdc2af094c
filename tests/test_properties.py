"""Properties that hold whatever the data: order and partitioning independence, idempotence, coverage."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wakeline import jobs
from wakeline.operators import anomalies as A
from wakeline.operators import cleaning as C
from wakeline.operators import tracks as T
from wakeline.sources.reports import load_reports

from .compare import assert_same_rows

AT = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
RUN_TIME = {"processed_at", "track_processed_at", "dbt_run_timestamp", "created_at"}


def _rows(df):
    cols = [c for c in df.columns if c not in RUN_TIME]
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def odd_raw(spark, data_root):
    return load_reports(spark, os.path.join(data_root, "odd", "ais_reports.parquet"))


def test_results_do_not_depend_on_input_order_or_partitions(spark, odd_raw):
    shuffled = odd_raw.repartition(13).sortWithinPartitions(F.rand(7))
    for build in (
        lambda raw: C.clean_reports(raw, AT),
        lambda raw: T.build_vessel_tracks(C.clean_reports(raw, AT), AT, target_rows=50),
        lambda raw: A.detect_anomalies(C.clean_reports(raw, AT), AT, target_rows=50),
    ):
        assert _rows(build(odd_raw)) == _rows(build(shuffled))


def test_split_and_whole_vessel_scans_agree_on_odd_rows(spark, odd_raw):
    cleaned = C.clean_reports(odd_raw, AT)
    # Running sums are added up in a different order when a vessel is split,
    # so doubles agree to rounding, not to the last bit.
    for build in (lambda t: T.build_vessel_tracks(cleaned, AT, target_rows=t), lambda t: T.haversine_legs(cleaned, target_rows=t)):
        split, whole = build(3), build(10_000_000)
        cols = [c for c in whole.columns if c not in RUN_TIME and c != "location_point"]
        assert_same_rows(split.toPandas(), whole.toPandas(), cols, rel=1e-9, abs_=1e-6)


def test_cleaning_keeps_every_valid_row_and_rejects_the_rest(spark, odd_raw):
    valid = odd_raw.filter(C.is_valid()).count()
    assert C.clean_reports(odd_raw, AT).count() == valid
    assert C.rejected_reports(odd_raw).count() == odd_raw.count() - valid


def test_pruned_and_tracked_rows_partition_trusted_rows(spark, odd_raw):
    cleaned = C.clean_reports(odd_raw, AT)
    trusted = T.trusted_positions(cleaned).count()
    assert T.build_vessel_tracks(cleaned, AT).count() + T.gap_pruned_positions(cleaned).count() == trusted


def test_every_vessel_with_a_summary_is_tracked_or_listed_without_track(spark, data_root):
    tables = os.path.join(data_root, "odd")
    summary = {r.mmsi for r in jobs.vessel_summary(spark, tables).collect()}
    latest = {r.mmsi for r in jobs.latest_position(spark, tables).collect()}
    without = {r.mmsi for r in jobs.vessels_without_track(spark, tables).collect()}
    assert latest | without == summary and not latest & without

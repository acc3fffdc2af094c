"""Physical plan shape: pushed-down scans, bounded broadcasts, Python only where the walk needs it."""

import os

from wakeline import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_track_build_reads_stored_cleaned_rows_and_runs_no_python(spark, data_root):
    plan = _plan(jobs.track_table(spark, os.path.join(data_root, "sf0.001")))
    assert "ais_reports.parquet" not in plan  # starts from the stored legs and cleaned rows
    assert "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan and "BatchEvalPython" not in plan


def test_cleaning_scans_only_needed_columns_with_pushed_filters(spark, data_root):
    df = jobs.high_speed_events(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(MMSI), GreaterThanOrEqual(MMSI,100000000), LessThanOrEqual(MMSI,999999999)" in plan
    assert "source_file" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_display_tracks_use_python_only_for_the_walk(spark, data_root):
    plan = _plan(jobs.display_tracks(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert "BatchEvalPython" not in plan


def test_fleet_thinning_ranks_stored_walked_tracks(spark, data_root):
    plan = _plan(jobs.downsample_fleet_tracks(spark, os.path.join(data_root, "sf0.001")))
    assert "InPandas" not in plan

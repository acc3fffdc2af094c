import datetime as dt
import os

import pandas as pd
import pytest

from wakeline import jobs
from wakeline.schemas import REPORT_COLUMNS
from wakeline.sources.reports import read_ais_csv


def test_csv_reader_keeps_blanks_and_nulls_tokens(spark, tmp_path):
    # Made-up report rows for the test, written as a delivered CSV would be.
    rows = pd.DataFrame([
        ["366000001", "2026-05-01T00:00:00", "10.5", "20.25", "5.0", "90.0", "511", "  ", "IMO9000001", "WD1",
         "70.0", "0", "100", "20", "5", "70", "A"],
        ["366000002", "2026-05-01 00:00:00Z", "NA", "20", "", "NaN", "", "Vessel 2", "None", "WD2",
         "70.5", "1", "100", "20", "", "0", "B"],
    ], columns=REPORT_COLUMNS)
    folder = tmp_path / "csv"
    folder.mkdir()
    rows.to_csv(folder / "ais_part_1.csv", index=False)
    got = read_ais_csv(spark, str(folder)).orderBy("MMSI").collect()
    assert got[0].VesselName == "  " and got[0].LAT == 10.5 and got[0].VesselType == 70.0 and got[0].Heading == 511.0
    assert got[1].LAT is None and got[1].SOG is None and got[1].COG is None and got[1].IMO is None
    assert got[1].VesselType == 70.5 and got[1].Draft is None
    assert {r.source_file for r in got} == {"ais_part_1.csv"}


def test_feed_latency_counts_and_maximum(spark, data_root):
    from wakeline.operators import sql_statements as R

    from .duckdb_views import connect

    tables = os.path.join(data_root, "sf0.01")
    got = {(r.feed, r.landing_day): (r.files, r.reports, round(r.max_delay_hours, 6), r.median_delay_hours)
           for r in jobs.feed_latency(spark, tables).collect()}
    sql = R.over(
        {"raw": R.statement("raw_reports"), "valid": R.statement("valid_reports"), "cleaned": R.statement("cleaned_reports")},
        "SELECT f.feed, CAST(timezone('UTC', f.landed_at) AS DATE) AS landing_day, count(DISTINCT c.source_file) AS files, "
        "count(*) AS reports, max(date_diff('second', c.base_datetime, timezone('UTC', f.landed_at))) / 3600.0 AS max_h, "
        "min(date_diff('second', c.base_datetime, timezone('UTC', f.landed_at))) / 3600.0 AS min_h "
        "FROM cleaned c JOIN feed_files f ON f.file_name = c.source_file GROUP BY 1, 2",
    )
    want = connect(tables).execute(sql).df()
    assert len(want) == len(got)
    for r in want.itertuples():
        files, reports, max_h, median = got[(r.feed, r.landing_day.date() if hasattr(r.landing_day, "date") else r.landing_day)]
        assert (files, reports) == (r.files, r.reports)
        assert abs(max_h - r.max_h) < 1e-5 and r.min_h - 1e-9 <= median <= r.max_h + 1e-9

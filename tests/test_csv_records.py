"""CSV records against Python's own reader, also where files are read in many pieces."""

import csv
import io
import random

import pytest

from wakeline.schemas import REPORT_COLUMNS
from wakeline.sources.csv_records import fields, read_records, unclosed
from wakeline.sources.reports import read_ais_csv


def _text(rng):
    return "".join(rng.choices(["a", "b c", '"', ",", "\n", "\r\n", "é", " ", "1.5"], k=rng.randint(0, 6)))


def test_fields_and_open_quotes_equal_pythons_reader():
    rng = random.Random(1)
    for _ in range(3000):
        out = io.StringIO()
        row = [_text(rng) for _ in range(rng.randint(1, 5))]
        csv.writer(out, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]), lineterminator="").writerow(row)
        record = out.getvalue()
        assert fields(record) == next(csv.reader([record])) == row or record in ("", '""')
        inside = False
        for line in record.split("\n")[:-1]:
            inside = unclosed(line, inside)
            assert inside  # every line break of a record stands in a text
        assert not unclosed(record.split("\n")[-1], inside)
    assert fields('5" gun,a"b"c,"x"y') == ['5" gun', 'a"b"c', "xy"] and not unclosed('5" gun')


def test_one_file_with_line_breaks_is_read_by_many_tasks(spark, tmp_path):
    rng = random.Random(2)
    rows = [[str(i), _text(rng), _text(rng)] for i in range(3000)]
    with open(tmp_path / "big.csv", "w", newline="") as out:
        csv.writer(out, lineterminator="\n").writerows([["id", "one", "two"], *rows])
    with open(tmp_path / "small.csv", "w", newline="") as out:
        csv.writer(out).writerows([["two", "id"], ["x\r\ny", "-1"]])
    settings = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "100"}
    before = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        read = read_records(spark, str(tmp_path), ["two", "id", "absent"])
        assert read.rdd.getNumPartitions() > 20
        got = read.collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((r.source_file, r.id, r.two, r.absent) for r in got) == sorted(
        [("big.csv", i, two, None) for i, _, two in rows] + [("small.csv", "-1", "x\r\ny", None)]
    )


def test_columns_far_to_the_right_are_read(spark, tmp_path):
    header = [f"other{i}" for i in range(90)] + REPORT_COLUMNS
    with open(tmp_path / "wide.csv", "w", newline="") as out:
        csv.writer(out).writerows([header, ["x"] * 90 + ["219000001", "2026-05-01T00:00:00", "55.5", "12.5"] + [""] * 13])
    row = read_ais_csv(spark, str(tmp_path)).first()
    assert (row.MMSI, row.LAT, row.LON, row.VesselName) == (219000001, 55.5, 12.5, None)


def test_an_unclosed_quote_is_an_error(spark, tmp_path):
    (tmp_path / "broken.csv").write_text('id,name\n1,"open\n' + "2,x\n" * 2000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        with pytest.raises(Exception, match="never closed"):
            read_records(spark, str(tmp_path), ["id"]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

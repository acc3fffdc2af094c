"""Checking and parsing the arguments of track and anomaly requests.

Requests arrive as rows (one per request) with their arguments as typed by a
client.  Every request gets its first argument error, or NULL when it is
valid; only valid requests produce rows in the lookups.  Absent arguments take
their defaults: 2000 points for a display track, pages of 50, page 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import request_time, request_time_ok
from ..schemas import MMSI_MAX, MMSI_MIN

DEFAULT_MAX_POINTS = 2000
MAX_MAX_POINTS = 10000
DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 500
DEFAULT_PAGE = 1
# How many more reports than the display size are fetched before thinning.
FETCH_FACTOR = 5


def _first_error(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, failed in checks:
        failed = F.coalesce(failed, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def _mmsi_bad() -> Column:
    return F.col("mmsi").isNotNull() & ~F.col("mmsi").between(MMSI_MIN, MMSI_MAX)


def track_request_errors(requests: DataFrame) -> DataFrame:
    """(request_id, kind='track', error) for every track request."""
    error = _first_error([
        ("max_points", ~F.col("max_points").between(1, MAX_MAX_POINTS)),
        ("mmsi", _mmsi_bad()),
        ("time", ~(request_time_ok("start_time") & request_time_ok("end_time"))),
    ])
    return requests.select("request_id", F.lit("track").alias("kind"), error.alias("error"))


def anomaly_request_errors(requests: DataFrame) -> DataFrame:
    """(request_id, kind='anomaly', error) for every anomaly request."""
    error = _first_error([
        ("page_size", ~F.col("page_size").between(1, MAX_PAGE_SIZE)),
        ("page", F.col("page") < 1),
        ("mmsi", _mmsi_bad()),
        ("time", ~request_time_ok("since")),
    ])
    return requests.select("request_id", F.lit("anomaly").alias("kind"), error.alias("error"))


def request_argument_errors(track_requests: DataFrame, anomaly_requests: DataFrame) -> DataFrame:
    """The first argument error of every track and anomaly request (NULL when valid)."""
    return track_request_errors(track_requests).unionByName(anomaly_request_errors(anomaly_requests))


def valid_track_requests(requests: DataFrame) -> DataFrame:
    """Valid track requests with parsed bounds (UTC wall clock) and defaults applied."""
    errors = track_request_errors(requests)
    return (
        requests.join(errors.filter(F.col("error").isNull()).select("request_id"), "request_id", "left_semi")
        .select(
            "request_id",
            "mmsi",
            request_time("start_time").alias("start_ts"),
            request_time("end_time").alias("end_ts"),
            F.coalesce("max_points", F.lit(DEFAULT_MAX_POINTS)).cast("int").alias("max_points"),
        )
    )


def valid_anomaly_requests(requests: DataFrame) -> DataFrame:
    """Valid anomaly requests with parsed lower bound and paging defaults applied."""
    errors = anomaly_request_errors(requests)
    return (
        requests.join(errors.filter(F.col("error").isNull()).select("request_id"), "request_id", "left_semi")
        .select(
            "request_id",
            "mmsi",
            request_time("since").alias("since_ts"),
            F.coalesce("page_size", F.lit(DEFAULT_PAGE_SIZE)).cast("int").alias("page_size"),
            F.coalesce("page", F.lit(DEFAULT_PAGE)).cast("int").alias("page"),
        )
    )


def check_mmsi(mmsi: int | None) -> int | None:
    """Validate an MMSI argument: None (no filter) or a nine-digit number, else ValueError."""
    if mmsi is None:
        return None
    if isinstance(mmsi, bool) or not isinstance(mmsi, int) or not MMSI_MIN <= mmsi <= MMSI_MAX:
        raise ValueError("mmsi must be a 9-digit integer")
    return mmsi

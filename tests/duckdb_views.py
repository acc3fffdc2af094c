"""DuckDB over the delivered tables, for plain-SQL expectations."""

from __future__ import annotations

import os

import duckdb

TABLES = ["ais_reports", "feed_files", "track_requests", "anomaly_requests"]


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con

"""Row-multiset comparison of Spark results with expected pandas frames."""

from __future__ import annotations

import datetime as dt
import decimal

import numpy as np
import pandas as pd


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None) if v is not pd.NaT else None
    if v is pd.NaT:
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def normalize(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return rows


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{round(v, 4):.4f}"))
        else:
            out.append((0, str(v)))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str], rel: float = 1e-9, abs_: float = 1e-6):
    a = sorted(normalize(actual, columns), key=_key)
    e = sorted(normalize(expected, columns), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = []
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, float) or isinstance(y, float):
                ok = abs(float(x) - float(y)) <= abs_ + rel * abs(float(y))
            else:
                ok = x == y
            if not ok:
                bad.append((c, x, y, ra, re_))
                break
        if len(bad) > 5:
            break
    assert not bad, "mismatches:\n" + "\n".join(map(str, bad))

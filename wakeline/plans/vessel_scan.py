"""Per-vessel ordered scans that stay parallel when one vessel holds a large share of the rows.

Track metrics need, for every report, its rank within the vessel, the previous
report, running totals and trailing averages, all in the vessel's report
order.  A plain ``Window.partitionBy("mmsi")`` puts every report of a vessel
into one task, and one shared MMSI can carry a large share of all rows, so the
work for that vessel would not spread over the cluster.

Only vessels above a limit need more than such a window; all others take one
shuffle and one sort.  A vessel with more than ``target_rows`` reports is cut into consecutive
time slices ("segments") of equal width, chosen so that a segment holds about
``target_rows`` reports.  Windows run per (vessel, segment); a small table
with one row per segment (row count, last row, totals, last few values) is
scanned per vessel to give each segment what came before it, and joined back.

The table of such vessels has at most ``total_rows / target_rows`` rows; that
bound is what makes it safe to broadcast.  Their report rows are shuffled once,
on (vessel, segment).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import micros_between
from ..session import cut_lineage

# Reports per segment above which a vessel is split.
DEFAULT_TARGET_ROWS = 2_000_000
# Narrowest time slice, in microseconds.
MIN_SEGMENT_MICROS = 1_000_000

#: Columns that :func:`with_previous` adds for :func:`with_running`.
SCAN_COLUMNS = ("_whole", "_seg", "_lseq", "_seg_rows")

_UNBOUNDED = Window.unboundedPreceding


def add_segments(
    df: DataFrame,
    time_col: str,
    key: str = "mmsi",
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Add ``_seg``: 0 for ordinary vessels, a time-slice number from 1 on for heavy ones.

    ``time_col`` must be non-NULL.  Segments are consecutive in time, so
    every report of segment s precedes every report of segment s + 1.
    """
    span = micros_between(F.col("_t0"), F.col("_t1")) + 1
    heavy = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(time_col).alias("_t0"), F.max(time_col).alias("_t1"))
        .filter(F.col("_n") > target_rows)
        .select(
            F.col(key),
            F.col("_t0"),
            F.greatest(F.lit(MIN_SEGMENT_MICROS), F.ceil(span * F.lit(float(target_rows)) / F.col("_n")))
            .cast("long")
            .alias("_width"),
        )
    )
    slice_number = 1 + F.floor(micros_between(F.col("_t0"), F.col(time_col)) / F.col("_width"))
    return (
        df.join(F.broadcast(heavy), key, "left")
        .withColumn("_seg", F.coalesce(slice_number, F.lit(0)).cast("long"))
        .drop("_width", "_t0")
    )


def _order_key(order: list[str]) -> Column:
    """A struct that sorts like the ascending, NULLs-last order of ``order``."""
    parts = []
    for i, c in enumerate(order):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    return F.struct(*parts)


def with_previous(
    df: DataFrame,
    order: list[str],
    carry: list[str],
    key: str = "mmsi",
    target_rows: int = DEFAULT_TARGET_ROWS,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Rank every row within its vessel and attach the previous row's values.

    ``order`` lists the sort columns (ascending, NULLs last; the first is the
    non-NULL time column).  Adds ``seq`` (1-based rank), ``prev_<c>`` for each
    column in ``carry`` (NULL on a vessel's first row), ``vessel_rows`` and the
    SCAN_COLUMNS used by :func:`with_running`.  Columns in ``carry`` should be order columns, so
    rows tied in the order cannot disagree about them.

    ``seed`` continues tracks whose earlier rows are not in ``df``: one row
    per vessel with ``key``, ``rows_before`` (how many rows came earlier) and
    ``last`` (a struct of the ``carry`` values of the last earlier row).  It
    enters the stitching as a segment before all others.
    """
    if seed is not None:
        return _segments_with_previous(df, order, carry, key, target_rows, seed)
    heavy = cut_lineage(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > target_rows).select(key))
    if heavy.isEmpty():
        return _vessels_with_previous(df, order, carry, key)
    ordinary, split = (df.join(F.broadcast(heavy), key, how) for how in ("left_anti", "left_semi"))
    return _vessels_with_previous(ordinary, order, carry, key).unionByName(
        _segments_with_previous(split, order, carry, key, target_rows, seed)
    )


def _vessels_with_previous(df: DataFrame, order: list[str], carry: list[str], key: str) -> DataFrame:
    """:func:`with_previous` for vessels that fit into one task."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    ranked = df.select(
        "*",
        F.row_number().over(w).cast("long").alias("seq"),
        F.count(F.lit(1)).over(w.rowsBetween(_UNBOUNDED, Window.unboundedFollowing)).alias("vessel_rows"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry],
    )
    # As constants, these let the optimizer leave out what only split vessels need.
    whole = [F.lit(True).alias("_whole"), F.lit(0).cast("long").alias("_seg"), F.col("seq").alias("_lseq"), F.col("vessel_rows").alias("_seg_rows")]
    return ranked.select("*", *whole)


def _segments_with_previous(
    df: DataFrame, order: list[str], carry: list[str], key: str, target_rows: int, seed: DataFrame | None
) -> DataFrame:
    """:func:`with_previous` for vessels that are cut into segments or continued from a seed."""
    seg = add_segments(df, order[0], key, target_rows)
    w = Window.partitionBy(key, "_seg").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    local = seg.select(
        "*",
        F.lit(False).alias("_whole"),
        F.row_number().over(w).cast("long").alias("_lseq"),
        *[F.lag(c).over(w).alias(f"_lprev_{c}") for c in carry],
    )
    # One row per segment, computed by partial aggregation of the segment's rows.
    last = F.max_by(F.struct(*[F.col(c) for c in carry]), _order_key(order)) if carry else F.lit(None)
    ends = seg.groupBy(key, "_seg").agg(F.count(F.lit(1)).alias("_seg_rows"), last.alias("_last"))
    if seed is not None:
        ends = ends.unionByName(
            seed.select(key, F.lit(-1).cast("long").alias("_seg"), F.col("rows_before").alias("_seg_rows"),
                        F.col("last").cast(ends.schema["_last"].dataType).alias("_last"))
        )
    ws = Window.partitionBy(key).orderBy("_seg")
    ends = ends.select(
        key,
        "_seg",
        "_seg_rows",
        F.coalesce(F.sum("_seg_rows").over(ws.rowsBetween(_UNBOUNDED, -1)), F.lit(0)).alias("_seq_offset"),
        F.lag("_last").over(ws).alias("_carry"),
        F.sum("_seg_rows").over(Window.partitionBy(key)).alias("vessel_rows"),
    )
    out = local.join(ends, [key, "_seg"], "left")
    first = F.col("_lseq") == 1
    return out.select(
        *[c for c in out.columns if not c.startswith("_lprev_") and c not in ("_carry", "_seq_offset")],
        (F.col("_seq_offset") + F.col("_lseq")).cast("long").alias("seq"),
        *[F.when(first, F.col("_carry")[c]).otherwise(F.col(f"_lprev_{c}")).alias(f"prev_{c}") for c in carry],
    )


def with_running(
    df: DataFrame,
    sums: dict[str, Column],
    trailing: dict[str, tuple[Column, int]] | None = None,
    key: str = "mmsi",
    seed: DataFrame | None = None,
) -> DataFrame:
    """Running sums and trailing-window sums in vessel order, across segments.

    ``df`` comes from :func:`with_previous`.  For each ``name -> value`` in
    ``sums`` adds ``name``: the sum of ``value`` over the vessel's rows up to
    and including this one.  For each ``name -> (value, k)`` in ``trailing``
    adds ``name``: the sum over this row and up to ``k - 1`` rows before it
    (fewer at the start of a track).  NULL values count as nothing.

    ``seed`` continues tracks whose earlier rows are not in ``df``: one row per
    vessel with ``key``, ``tot_<name>`` (the sum over the earlier rows) for each
    running sum and ``tail_<name>`` (the last ``k - 1`` earlier values, oldest
    first) for each trailing sum.
    """
    trailing = trailing or {}
    if seed is not None:
        return _segments_with_running(cut_lineage(df), sums, trailing, key, seed)
    split = df.where(~F.col("_whole"))
    ordinary = _vessels_with_running(df.where("_whole"), sums, trailing, key)
    if split.isEmpty():
        return ordinary
    # The segments' totals and the running values both start from these rows.
    return ordinary.unionByName(_segments_with_running(cut_lineage(split), sums, trailing, key, seed))


def _vessels_with_running(df: DataFrame, sums: dict[str, Column], trailing: dict[str, tuple[Column, int]], key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy("_lseq")  # the rank given before also decides ties
    staged = df.select("*", *[v.alias(f"_v_{n}") for n, v in sums.items()], *[v.alias(f"_t_{n}") for n, (v, _) in trailing.items()])
    totals = [F.coalesce(F.sum(f"_v_{n}").over(w.rowsBetween(_UNBOUNDED, 0)), F.lit(0)).alias(n) for n in sums]
    recent = [
        F.coalesce(F.sum(f"_t_{n}").over(w.rowsBetween(-(k - 1), 0)).cast("double"), F.lit(0.0)).alias(n) for n, (_, k) in trailing.items()
    ]
    return staged.select(*df.columns, *totals, *recent)


def _segments_with_running(
    df: DataFrame, sums: dict[str, Column], trailing: dict[str, tuple[Column, int]], key: str, seed: DataFrame | None
) -> DataFrame:
    w = Window.partitionBy(key, "_seg").orderBy("_lseq")
    staged = df.select("*", *[v.alias(f"_v_{n}") for n, v in sums.items()],
                       *[v.alias(f"_t_{n}") for n, (v, _) in trailing.items()])

    aggs = [F.sum(f"_v_{n}").alias(f"_tot_{n}") for n in sums]
    for n, (_, k) in trailing.items():
        tail = F.when(F.col("_lseq") > F.col("_seg_rows") - (k - 1), F.struct(F.col("_lseq"), F.col(f"_t_{n}").alias("v")))
        aggs.append(F.sort_array(F.collect_list(tail)).alias(f"_tail_{n}"))
    totals = staged.groupBy(key, "_seg").agg(*aggs)
    if seed is not None:
        seeded = [F.col(key), F.lit(-1).cast("long").alias("_seg")]
        seeded += [F.col(f"tot_{n}").cast(totals.schema[f"_tot_{n}"].dataType).alias(f"_tot_{n}") for n in sums]
        for n in trailing:
            tail_type = totals.schema[f"_tail_{n}"].dataType
            indexed = F.transform(F.col(f"tail_{n}"), lambda v, i: F.struct(i.alias("_lseq"), v.alias("v")))
            seeded.append(indexed.cast(tail_type).alias(f"_tail_{n}"))
        totals = totals.unionByName(seed.select(*seeded))

    ws = Window.partitionBy(key).orderBy("_seg")
    before = ws.rowsBetween(_UNBOUNDED, -1)
    cols = [F.col(key), F.col("_seg")]
    cols += [F.coalesce(F.sum(f"_tot_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in sums]
    for n, (_, k) in trailing.items():
        # Values of the last k - 1 rows before the segment: they lie in at most
        # the k - 1 previous segments, since every segment has at least one row.
        prev_tails = F.collect_list(F.struct(F.col("_seg"), F.col(f"_tail_{n}").alias("t"))).over(ws.rowsBetween(-(k - 1), -1))
        flat = F.flatten(F.transform(F.sort_array(prev_tails), lambda s: F.transform(s["t"], lambda e: e["v"])))
        cols.append(F.slice(flat, F.greatest(F.size(flat) - (k - 1) + 1, F.lit(1)), k - 1).alias(f"_carry_{n}"))
    offsets = totals.select(*cols)

    local = staged.select(
        "*",
        *[F.sum(f"_v_{n}").over(w.rowsBetween(_UNBOUNDED, 0)).alias(f"_run_{n}") for n in sums],
        *[F.sum(f"_t_{n}").over(w.rowsBetween(-(k - 1), 0)).alias(f"_win_{n}") for n, (_, k) in trailing.items()],
    )
    out = local.join(offsets, [key, "_seg"], "left")
    result = [F.col(c) for c in df.columns]
    for n in sums:
        result.append((F.col(f"_off_{n}") + F.coalesce(F.col(f"_run_{n}"), F.lit(0))).alias(n))
    for n, (_, k) in trailing.items():
        need = F.lit(k) - F.col("_lseq")
        carry = F.col(f"_carry_{n}")
        take = F.slice(carry, F.greatest(F.size(carry) - need + 1, F.lit(1)), F.greatest(need, F.lit(0)))
        carried = F.aggregate(take, F.lit(0.0).cast("double"), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0)))
        extra = F.when(need > 0, carried).otherwise(F.lit(0.0))
        result.append((F.coalesce(F.col(f"_win_{n}").cast("double"), F.lit(0.0)) + extra).alias(n))
    return out.select(*result)


def drop_scan_columns(df: DataFrame) -> DataFrame:
    """Remove the segment bookkeeping columns."""
    return df.drop(*SCAN_COLUMNS)

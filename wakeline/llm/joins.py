"""Choosing how to join a table whose size is only known once it is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A stored table with up to this many rows and bytes is sent to every task; a larger one is shuffled.
BROADCAST_ROWS, BROADCAST_BYTES = 50_000, 32 << 20


def small_side(table: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast only if it is known to be small."""
    if table.count() > BROADCAST_ROWS:
        return table
    written = F.octet_length(F.to_json(F.struct(*(F.col(c).alias(str(i)) for i, c in enumerate(table.columns)))))
    return F.broadcast(table) if (table.agg(F.sum(written)).first()[0] or 0) <= BROADCAST_BYTES else table

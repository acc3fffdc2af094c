"""Places of rows in a sort order, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.joins import small_side
from wakeline.session import cut_lineage

#: Spark numbers the rows of task t from t * 2 ** 33.
_TASK_BITS = 33


def numbered(rows: DataFrame, group: str, order: list) -> DataFrame:
    """Add each row's ``place`` (from 0) in ``order`` within its group, and the group's ``size``.

    Rows are range-partitioned by group and order, so a group of any size is
    dealt to many tasks.  A small table of row counts per group and task then
    turns places within a task into places within the group.  ``group`` must
    not be null; rows that are equal in ``order`` get places in any order.
    The result reads a stored table.
    """
    keys = [F.col(group), *order]
    sorted_rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    stored = cut_lineage(sorted_rows.withColumn("place", F.monotonically_increasing_id()))
    task = F.shiftright("place", _TASK_BITS)
    whole = Window.partitionBy("_of")
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy(F.col(group).alias("_of"), task.alias("_task")).agg(
        F.count(F.lit(1)).alias("n"), F.min("place").alias("first")
    )
    starts = counts.select(
        "_of", "_task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("_shift"), F.sum("n").over(whole).alias("size")
    )
    joined = stored.join(small_side(cut_lineage(starts)), (F.col(group) == F.col("_of")) & (task == F.col("_task")))
    return joined.withColumn("place", F.col("place") + F.col("_shift")).drop("_of", "_task", "_shift")

"""Connected components of a graph given as links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (a, b: long) to the smallest node it reaches: node, root.

    Every round points a node's larger neighbours, then its smaller ones, at
    the smallest node near it, until each component is a star around its
    smallest node.  Rounds grow with the logarithm of the longest path.
    """
    stars = cut_lineage(_ordered(links.select("a", "b")))
    state = _state(stars)
    while True:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _toward_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = _ordered(larger)
        down = larger.select(F.col("b").alias("a"), F.col("a").alias("b"))  # from a node to its smaller ones
        smaller = _toward_least(down)
        stars = cut_lineage(
            _ordered(
                smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
                    smaller.select("a", F.col("least").alias("b"))
                )
            )
        )
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("b").alias("node"), F.col("a").alias("root")).unionAll(
                stars.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
            )


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links between different nodes, the smaller one first."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _toward_least(links: DataFrame) -> DataFrame:
    """Each link a, b with the least node among a and its neighbours."""
    least = links.groupBy(F.col("a").alias("of")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return links.join(least, F.col("a") == F.col("of")).select("a", "b", "least")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.hash("a", "b"))).first())

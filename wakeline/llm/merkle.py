"""A Merkle manifest of a dataset: proof for every row that it belongs to the dataset.

Rows are hashed to leaves and, per group, neighbouring nodes are hashed to
parents until one root is left; the groups' roots form one more tree.  A row's
path holds what its ancestors' siblings contribute, so its leaf can be folded
up to the root, which shows whether the row is still as it was.

All levels inside a block of neighbouring leaves are computed in one sorted pass.
On each level the first leaf of a node stands for it: columns at fixed offsets
before and behind it, masked by its slot in the run, hold its siblings, and the
first child of each run hashes the parent.  The blocks' roots are the leaves of the next
pass, so no task ever sees more than a block of a tree.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.joins import small_side
from wakeline.llm.numbering import numbered
from wakeline.session import cut_lineage

#: Nodes hashed to one parent.
FANOUT = 2
#: Levels computed in one pass; a block holds FANOUT ** LEVELS leaves.
LEVELS = 10

_LEVEL = "struct<before: string, after: string>"


def digest(*parts: Column) -> Column:
    """Hex SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(*fields: Column) -> Column:
    """A row's leaf: each field as its length in bytes and its value, or ``-`` for null, so that no two rows look alike."""
    texts = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(node: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, node, lambda below, level: digest(level["before"], below, level["after"]))


def siblings(path: Column) -> Column:
    """All siblings on a path in one text, from the leaf to the root and from left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Build the tree over ``rows``, which hold each row's leaf hash.

    Leaves ascend by ``order`` (null first, then by leaf) within their group,
    and the groups' roots by group (null first, then by UTF-8 bytes).
    Returns per input row: row (all its columns as a struct), subroot (root of
    its group), path (an entry per level up to the root: hashes before and
    after the node) and root.  A tree with one leaf has it as its root; repeated
    rows are leaves of their own; an empty table gives an empty one.  Rows are
    shuffled, so leave texts out of them.
    """
    given = rows.select(F.struct(*rows.columns).alias("row"))
    nodes = given.select("row", F.coalesce(F.concat(F.lit("="), F.col("row")[group]), F.lit("")).alias("tree"), F.col("row")[leaf].alias("node"))
    per_group = cut_lineage(_with_paths(numbered(nodes, "tree", [F.col("row")[order], F.col("node")])))
    subroots = per_group.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("of"), F.col("root").alias("node"))
    top = _with_paths(numbered(subroots, "tree", [F.col("of")])).select("of", F.col("path").alias("onward"), F.col("root").alias("top"))
    joined = per_group.join(small_side(cut_lineage(top)), F.col("tree") == F.col("of"))
    return joined.select("row", F.col("root").alias("subroot"), F.concat("path", "onward").alias("path"), F.col("top").alias("root"))


def _with_paths(nodes: DataFrame) -> DataFrame:
    """Add path and root to the nodes (tree, place, size, node and others) of one or more trees."""
    return _climb(nodes, nodes.agg(F.max("size")).first()[0] or 0)


def _climb(nodes: DataFrame, largest: int) -> DataFrame:
    width, most = FANOUT**LEVELS, min(LEVELS, next(n for n in count() if FANOUT**n >= largest))
    columns = [c for c in nodes.columns if c != "node"]
    block = Window.partitionBy("tree", "block").orderBy("place")
    levels = nodes.withColumn("block", F.floor(F.col("place") / width))
    for level in range(most):
        step = FANOUT**level
        slot = F.floor(F.col("place") / step) % FANOUT
        stands = (F.col("place") % step == 0) & (F.col("size") > step)  # for a node with a parent
        before = [F.when(slot >= i, F.lag("node", i * step).over(block)) for i in range(FANOUT - 1, 0, -1)]
        after = [F.when(slot < FANOUT - i, F.lead("node", i * step).over(block)) for i in range(1, FANOUT)]
        sides = F.struct(*(F.concat(*(F.coalesce(n, F.lit("")) for n in side)).alias(name) for name, side in (("before", before), ("after", after))))
        levels = levels.withColumn(f"level{level}", F.when(stands, sides))
        parent = F.when(slot == 0, digest(F.col("node"), F.col(f"level{level}.after")))
        levels = levels.withColumn("node", F.when(stands, parent).when(F.col("size") <= step, F.col("node")))
    # A leaf's ancestor on a level is the last node that started at or before it.
    latest = [F.last(f"level{level}", ignorenulls=True).over(block) for level in range(most)]
    path = F.array_compact(F.array(F.lit(None).cast(_LEVEL), *latest))
    done = levels.select(
        *columns, "block", "node", path.alias("path"), F.last("node", ignorenulls=True).over(block).alias("root")
    )
    if largest <= width:
        return done.drop("block", "node")
    done = cut_lineage(done)
    roots = done.where(F.col("place") % width == 0).select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"), "node")
    upper = _climb(roots, -(-largest // width)).select(
        F.col("tree").alias("above"), F.col("place").alias("at"), F.col("path").alias("onward"), F.col("root").alias("top")
    )
    joined = done.join(small_side(cut_lineage(upper)), (F.col("tree") == F.col("above")) & (F.col("block") == F.col("at")))
    return joined.select(*columns, F.concat("path", "onward").alias("path"), F.col("top").alias("root"))

"""Near-duplicates by SimHash fingerprints, linked through a binary trie joined with itself.

Distinct fingerprints are the leaves of a binary trie.  Pairs of trie nodes are
followed down together, adding up the bits in which they differ, and given up
as soon as they differ in more bits than allowed.  To share the work, the bits
are cut into blocks: two fingerprints within ``distance`` bits agree on all but
``distance`` blocks, so for each choice of free blocks the trie starts with the
others, and every subtree below those is joined by itself.  Its leaves differ
only in the free blocks, which bounds its size whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.joins import small_side
from wakeline.llm.links import components
from wakeline.session import cut_lineage, ship_library

BITS = 64
#: Blocks that agree in each subtree; with two free blocks a subtree has at most 2 ** 22 leaves.
FIXED_BLOCKS = 4
#: Node pairs followed at once, and hashes added up at once.
FRONTIER = 500_000
HASHES = 50_000
#: Leaves gathered before subtrees are joined together in one go.
LEAVES = 200_000


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text: per bit, whether over half of its shingle hashes have it set.

    Words are separated by ASCII white space and lower-cased in A-Z only.  A text
    with fewer words than a shingle has one shingle of them all; one without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shift = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shift))
    count, ones = max(1, len(words) - shingle_words + 1), np.zeros(BITS, np.int64)
    for start in range(0, count, HASHES):
        size = min(HASHES, count - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), 42) for _ in range(size)), "<u8", size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row a key (hash of id and text), doc_id and the text's fingerprint as a signed long (print)."""
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)], np.uint64)
            columns = [batch.column(2), batch.column(0), pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "print"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), _key(doc_id, text).alias("key"))
    return rows.mapInArrow(run, "key long, doc_id long, print long")


def _free_masks(distance: int) -> list[int]:
    """For each choice of free blocks, the bits in them."""
    edges = np.linspace(0, BITS, distance + FIXED_BLOCKS + 1).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, distance)]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs a, b of different fingerprints (column ``print``, distinct) that differ in at most ``distance`` bits."""
    if distance == 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    masks = _free_masks(distance)
    subtree = F.explode(
        F.array(*[
            F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(_signed(~m & (1 << BITS) - 1))).alias("top"))
            for i, m in enumerate(masks)
        ])
    ).alias("subtree")
    leaves = prints.select(subtree, "print").select("subtree.*", "print")
    several = leaves.repartition("choice", "top").sortWithinPartitions("choice", "top")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for choice, top, prints in _whole_subtrees(batches):
            for a, b in join_subtrees(choice, top, prints.view(np.uint64), masks, distance):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return several.mapInArrow(run, "a long, b long").distinct()


def _whole_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Sorted rows in portions that end where a subtree ends."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [np.asarray(c) for c in batch.columns]
        held.append(columns)
        if sum(len(c[0]) for c in held) >= LEAVES:
            choice, top, prints = (np.concatenate(c) for c in zip(*held))
            ends = np.flatnonzero((choice[1:] != choice[:-1]) | (top[1:] != top[:-1])) + 1
            if len(ends):
                yield [choice[: ends[-1]], top[: ends[-1]], prints[: ends[-1]]]
                held = [[choice[ends[-1] :], top[ends[-1] :], prints[ends[-1] :]]]
            else:
                held = [[choice, top, prints]]
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def join_subtrees(
    choice: np.ndarray, top: np.ndarray, prints: np.ndarray, masks: list[int], distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Follow pairs of trie nodes down each subtree; yields the leaves that stay within the distance.

    A node is a range of the sorted leaves; its children are the two parts with the next bit 0 and 1.
    """
    for i in np.unique(choice):
        mine = choice == i
        order = np.lexsort((prints[mine], top[mine]))
        tops, leaves = top[mine][order], prints[mine][order]
        bits = [b for b in range(BITS - 1, -1, -1) if masks[i] >> b & 1]
        starts = np.flatnonzero(np.r_[True, tops[1:] != tops[:-1]])
        stops = np.r_[starts[1:], len(tops)]
        large = stops - starts > 1
        first = np.stack([starts[large], stops[large], starts[large], stops[large], np.zeros(large.sum(), np.int64)])
        ones = [np.r_[0, np.cumsum((leaves >> np.uint64(b)) & np.uint64(1), dtype=np.int64)] for b in bits]
        pending = [(0, first)]
        while pending:
            depth, nodes = pending.pop()
            if nodes.shape[1] > FRONTIER:
                half = nodes.shape[1] // 2
                pending += [(depth, nodes[:, :half]), (depth, nodes[:, half:])]
            elif depth == len(bits):
                yield leaves[nodes[0]], leaves[nodes[2]]
            elif nodes.shape[1]:
                pending.append((depth + 1, _children(nodes, ones[depth], distance)))


def _children(nodes: np.ndarray, ones: np.ndarray, distance: int) -> np.ndarray:
    a, a_end, b, b_end, differing = nodes
    a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
    crossed = differing + 1
    itself = a == b
    pairs = np.concatenate(
        [
            np.stack([a, a_mid, b, b_mid, differing]),
            np.stack([a_mid, a_end, b_mid, b_end, differing]),
            np.stack([a, a_mid, b_mid, b_end, crossed]),
            np.stack([a_mid, a_end, b, b_mid, crossed])[:, ~itself],
        ],
        axis=1,
    )
    a, a_end, b, b_end, differing = pairs
    alone = (a == b) & (a_end - a == 1)
    return pairs[:, (a < a_end) & (b < b_end) & (differing <= distance) & ~alone]


def near_copies(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document its fingerprint and the smallest id it is linked to, directly or through others.

    Returns doc_id, fingerprint (16 hex digits) and component_id, one row per
    input row.  Null and empty texts have fingerprint zero and are linked like
    any other.  A null doc_id stays null and never names a component, unless no member has an id.
    """
    return _linked(docs, shingle_words, distance, doc_id, text).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The input rows without near copies: of linked documents, the one with the smallest id stays.

    Rows without an id go if a linked document has one.  Rows that repeat one
    document, with equal id and text, stay or go together.
    """
    linked = _linked(docs, shingle_words, distance, doc_id, text)
    goes = F.col("component_id").isNotNull() & ~F.col("component_id").eqNullSafe(F.col("doc_id"))
    gone = cut_lineage(linked.where(goes).select("key").distinct())
    return docs.join(small_side(gone), _key(doc_id, text) == F.col("key"), "left_anti")


def _key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def _linked(docs: DataFrame, shingle_words: int, distance: int, doc_id: str, text: str) -> DataFrame:
    """key, doc_id, print and component_id of every row."""
    prints = cut_lineage(fingerprints(docs, shingle_words, doc_id, text))
    distinct = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = components(close_pairs(distinct.select("print"), distance))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select(F.col("print").alias("of"), "component_id")
    return prints.join(named, F.col("print") == F.col("of"), "left").drop("of")

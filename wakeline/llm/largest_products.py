"""Exact search for the vectors with the largest inner products.

Vectors are compared with the queries in the order of their length, the longest
first.  A query needs no vector whose length times its own stays below the
products it already has, so the search ends where no query can gain any more.
Of the others, only the leading components after a rotation are multiplied at
first: an SVD puts most of the length into them, and what the rest can add is
limited by the lengths of the remaining parts (Cauchy-Schwarz).

Vectors are compared in blocks of bounded size, each a task's work with a bounded
chunk of queries.  Components are scaled and rounded down to whole numbers, so that
scores are exact and don't depend on the order of a sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.numbering import numbered
from wakeline.session import cut_lineage, ship_library

#: Components are whole multiples of 1 / SCALE, rounded down.
SCALE = 256
#: Vectors that the rotation is fitted to; it only decides how early vectors are ruled out.
SAMPLE = 10_000
#: Bytes of vectors in a block and of queries in a chunk; every pass compares so many times the blocks before it.
BLOCK_BYTES, GROWTH = 8 << 20, 8
#: Queries and vectors multiplied at once.
QUERIES, SLICE = 1024, 4096
#: The leading part of the rotated components.
LEADING = 0.25

_FOUND = "query long, query_id long, vec_id long, score long"


def _whole(column: pa.Array) -> np.ndarray:
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1) * SCALE)


def _with_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            length = np.sqrt((_whole(batch.column(1)) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(length)], ["vec_id", "vector", "length"])


def _products(queries: np.ndarray, vectors: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products; sums beyond the whole numbers of a double are made of Python's, and cut to a long's range."""
    if longest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(queries) @ exact(vectors).T, -(2**63) + 1, 2**63 - 1).astype(np.int64)


class Best:
    """The ``k`` best products of some queries so far."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, least: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.rows, self.queries, self.k = ids, rows, queries, k
        self.least = least  # products below are of no use; the smallest long as long as any is
        self.leading = max(1, int(LEADING * queries.shape[1]))
        self.rotation = rotation
        self.length = np.sqrt((queries**2).sum(axis=1))
        self.rotated, self.rest = self._turned(queries, self.length)
        self.found = np.empty((3, 0), np.int64)  # places of queries, ids of vectors, scores

    def _turned(self, vectors: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leading rotated components, and the length of the rest."""
        leading = vectors @ self.rotation[:, : self.leading]
        return leading, np.sqrt(np.maximum(0, length**2 - (leading**2).sum(axis=1)) + 1e-12 * length**2)

    def compare(self, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray, length: np.ndarray) -> None:
        """Take in vectors, which are at most as long as those before."""
        slack = 1 + 1e-9
        asks = np.flatnonzero(~(self.length * length[0] * slack < self.least))
        if not len(asks):
            return
        leading, rest = self._turned(vectors, length)
        most = self.rotated[asks] @ leading.T + np.outer(self.rest[asks], rest) + 1e-9 * np.outer(self.length[asks], length)
        useful = ~(most < self.least[asks, None])
        some = np.flatnonzero(useful.any(axis=0))
        asks = asks[useful.any(axis=1)]
        if not len(asks):
            return
        ids, rows = ids[some], rows[some]
        scores = _products(self.queries[asks], vectors[some], self.length[asks].max() * length[0])
        own = self.rows[asks, None] == rows
        scores[own] = np.iinfo(np.int64).min
        limit = self.least[asks]
        if len(ids) > self.k:
            limit = np.maximum(limit, np.partition(scores, -self.k, axis=1)[:, -self.k])
        at, column = np.nonzero((scores >= limit[:, None]) & ~own)
        self._merge(np.stack([asks[at], ids[column], scores[at, column]]))

    def _merge(self, new: np.ndarray) -> None:
        both = np.concatenate([self.found, new], axis=1)
        both = both[:, np.lexsort((both[1], -both[2], both[0]))]
        first = np.searchsorted(both[0], both[0])
        place = np.arange(both.shape[1]) - first
        self.found = both[:, place < self.k]
        last = both[:, place == self.k - 1]
        self.least[last[0]] = np.maximum(self.least[last[0]], last[2])

    def batch(self) -> pa.RecordBatch:
        at, vec_id, score = self.found
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (self.rows[at], self.ids[at], vec_id, score)], ["query", "query_id", "vec_id", "score"]
        )


def _rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """Directions in which the vectors of a bounded sample are longest, in descending order."""
    sample = vectors.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    whole = _whole(sample) if len(sample) else np.zeros((1, size))
    whole /= max(1.0, np.abs(whole).max())
    return np.linalg.svd(whole.T @ whole)[0]


def largest_products(
    vectors: DataFrame, query_every: int, k: int, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product, for every vector whose id is a multiple of ``query_every``.

    Returns query_id, rank (from 1), vec_id and score, the product of the scaled
    whole components.  Ties go to the smaller id.  Every row but the query's own
    is a candidate, so rows that repeat an id are queries and candidates of their
    own.  A query has fewer rows only if there are fewer candidates.  Null ids and vectors, vectors
    with null or non-finite components, and those whose number of components
    differs from that of most take no part; zero vectors do.  Other columns are ignored.
    """
    ship_library(vectors.sparkSession)
    wrong = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & ~wrong
    )
    size = usable.agg(F.mode(F.size("vector"), True)).first()[0] or 1
    usable = usable.where(F.size("vector") == size)
    rotation = _rotation(usable, size)
    per_block = max(1, BLOCK_BYTES // (8 * size))
    lengths = usable.mapInArrow(_with_length, f"vec_id long, vector {dict(usable.dtypes)['vector']}, length double")
    ordered = numbered(lengths.withColumn("all", F.lit(0)), "all", [F.col("length").desc(), F.col("vec_id")])
    ordered = ordered.withColumn("block", F.floor(F.col("place") / per_block)).drop("all", "size")
    queries = ordered.where(F.pmod("vec_id", F.lit(query_every)) == 0)
    facts = ordered.agg(F.max("block").alias("last"), F.count_if(F.pmod("vec_id", F.lit(query_every)) == 0).alias("queries")).first()
    chunks = max(1, -(-facts["queries"] // per_block))
    found = vectors.sparkSession.createDataFrame([], _FOUND)
    first = 0
    while first <= (-1 if facts["last"] is None else facts["last"]):
        until = max(1, first * GROWTH)
        blocks = ordered.where(F.col("block").between(first, until - 1))
        longest = blocks.agg(F.max("length")).first()[0]
        # A query without k products yet has no lower limit.
        least = found.groupBy("query").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least"))
        asking = queries.join(least, F.col("place") == F.col("query"), "left").where(
            F.col("least").isNull() | (F.col("length") * longest * (1 + 1e-9) >= F.col("least"))
        )
        asking = cut_lineage(asking.select("vec_id", "vector", "length", "place", "least"))
        if asking.isEmpty():
            break
        last = min(until - 1, facts["last"])
        best = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
        found = found.unionAll(_compared(asking, blocks, first, last, chunks, rotation, k))
        found = cut_lineage(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
        ranked, found, first = found, found.drop("rank"), until
    if first == 0:
        return found.select("query_id", F.lit(0).alias("rank"), "vec_id", "score")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _compared(asking: DataFrame, blocks: DataFrame, first: int, last: int, chunks: int, rotation: np.ndarray, k: int) -> DataFrame:
    """The best ``k`` of every block for every query, as far as they can be among its best of all."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Gather a chunk's queries, which come first, then take in a block's vectors as they come."""
        unit, waiting, groups = None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([c.to_numpy() for c in batch.columns[:2]], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                if unit != tuple(keys[start]):
                    yield from (g.batch() for g in groups)
                    unit, waiting, groups = tuple(keys[start]), [], []
                part = batch.slice(start, end - start)
                asks = int(np.searchsorted(~part.column(2).to_numpy(zero_copy_only=False), True))
                if asks:
                    waiting.append(part.slice(0, asks))
                if asks < part.num_rows:
                    if waiting:
                        groups, waiting = gathered(waiting), []
                    for at in range(asks, part.num_rows if groups else 0, SLICE):
                        ids, rows, vectors, length, _ = unpacked(part.slice(at, SLICE))
                        for group in groups:
                            group.compare(ids, rows, vectors, length)
        yield from (g.batch() for g in groups)

    def unpacked(part: pa.RecordBatch) -> tuple:
        ids, rows, length = (part.column(c).to_numpy() for c in (3, 4, 5))
        least = part.column(6).fill_null(np.iinfo(np.int64).min).to_numpy()
        return ids, rows, _whole(part.column(7)), length, least

    def gathered(waiting: list[pa.RecordBatch]) -> list[Best]:
        ids, rows, queries, _, least = (np.concatenate(c) for c in zip(*map(unpacked, waiting)))
        cuts = [slice(at, at + QUERIES) for at in range(0, len(ids), QUERIES)]
        return [Best(ids[c], rows[c], queries[c], least[c].copy(), rotation, k) for c in cuts]

    columns = ["vec_id", "place", "length", "least", "vector"]
    of_chunk = F.pmod(F.xxhash64("place"), F.lit(chunks)).alias("chunk")
    every_block = F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))).alias("block")
    every_chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))).alias("chunk")
    dealt = asking.select(of_chunk, every_block, F.lit(True).alias("asks"), *columns).unionAll(
        blocks.withColumn("least", F.lit(None).cast("long")).select(every_chunk, "block", F.lit(False).alias("asks"), *columns)
    )
    ordered = dealt.repartition("chunk", "block").sortWithinPartitions("chunk", "block", F.col("asks").desc(), "place")
    return ordered.mapInArrow(compare, _FOUND)

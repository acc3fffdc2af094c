"""Nearest vectors by inner product, through multi-probe p-stable hashing.

Vectors get one more component that makes them equally long, which turns the
largest inner product into the smallest distance.  Gaussian projections, cut
into steps, put near vectors into the same or neighbouring buckets.  A query
visits its own bucket and those a step away in some directions, in the order of
their estimated chance to hold a near vector, in several independent tables.
What it meets there is ranked by the exact inner product of the original vectors.

How finely vectors are hashed and how many buckets a query visits follows from a
bounded sample: the cheapest choice that finds enough of the sample's own nearest
vectors.  The more the vectors form groups, the fewer of them are compared.

A bucket is compared with its queries block by block, so neither a bucket that
holds many vectors nor one that many queries visit has to fit into memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.session import cut_lineage, ship_library

#: Independent tables, and the step in units of the longest vector.
TABLES, STEP = 2, 2.0
#: Numbers of projections per table to choose from; a query visits some of the 3 ** projections buckets at most a step away.
PROJECTIONS = (4, 6)
#: Sampled vectors and queries among them, and the share of their nearest vectors that has to be found.
SAMPLE, SAMPLE_QUERIES, RECALL = 5_000, 200, 0.95
#: Sending a query to a bucket takes about as long as comparing it with so many vectors.
SENDING = 100
#: Vectors in a block, and queries compared with it at once.
BLOCK, QUERIES = 20_000, 256

_OFFSET = 64  # keeps step numbers positive in a bucket's number


class BucketTables:
    """The projections, the same for every worker, and how many buckets a query visits in each table."""

    def __init__(self, dimension: int, longest: float, projections: int = 4, seed: int = 5):
        random = np.random.default_rng(seed)
        self.longest, self.projections = longest, projections
        self.directions = random.normal(size=(TABLES, dimension + 1, projections))
        self.shifts = random.uniform(0, 1, (TABLES, 1, projections))
        self.moves = np.array(list(product((-1, 0, 1), repeat=projections)))
        self.visits = len(self.moves)

    @classmethod
    def fitted(cls, sample: np.ndarray, longest: float, k: int, count: int) -> BucketTables:
        """The cheapest tables for ``count`` vectors with which the sample's own queries find enough of their ``k`` nearest."""
        queries = sample[:SAMPLE_QUERIES]
        scores = queries @ sample.T
        np.fill_diagonal(scores, -np.inf)
        near = np.argsort(-scores, axis=1, kind="stable")[:, : min(k, len(sample) - 1)]
        choices = []
        for projections in PROJECTIONS:
            tables = cls(sample.shape[1], longest, projections)
            turns = tables.turns(queries, sample)
            needed = np.sort(np.take_along_axis(turns.min(axis=0), near, axis=1), axis=None)
            last = needed[int(np.ceil(RECALL * len(needed))) - 1] if len(needed) else 0
            tables.visits = int(min(last + 1, len(tables.moves)))
            found = last < len(tables.moves)
            cost = (turns < tables.visits).mean() * count + SENDING * tables.visits
            choices.append((not found, cost, projections, tables))
        return min(choices, key=lambda c: c[:3])[3]

    def turns(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Per table, query and vector: how many buckets the query visits before the vector's own (at least all if never)."""
        own = self.cells(vectors)
        start, order = self._order(queries)
        turn = np.argsort(order, axis=-1, kind="stable")
        found = np.full((TABLES, len(queries), len(vectors)), len(self.moves), np.int64)
        digits = 3 ** np.arange(self.projections)[::-1]
        for table in range(TABLES):
            for i, cell in enumerate(start[table]):
                away = own[table] - cell
                reached = (np.abs(away) <= 1).all(axis=1)
                found[table, i, reached] = turn[table, i][((away[reached] + 1) * digits).sum(axis=1)]
        return found

    def _steps(self, vectors: np.ndarray, added: np.ndarray) -> np.ndarray:
        return np.concatenate([vectors, added[:, None]], axis=1) @ self.directions / STEP + self.shifts

    def _number(self, cells: np.ndarray) -> np.ndarray:
        return (np.clip(cells + _OFFSET, 0, 2 * _OFFSET - 1) * (2 * _OFFSET) ** np.arange(self.projections)).sum(axis=-1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        added = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return np.floor(self._steps(scaled, added)).astype(np.int64)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """A bucket per table (rows) and vector (columns)."""
        return self._number(self.cells(vectors))

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """The likeliest buckets per table and query."""
        cells, order = self._order(queries)
        return self._number(cells[:, :, None, :] + self.moves[order[..., : self.visits]])

    def _order(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each query's own cell, and the order in which it visits those around it."""
        scaled = queries / np.sqrt((queries**2).sum(axis=1, keepdims=True))
        steps = self._steps(scaled, np.zeros(len(scaled)))
        cells = np.floor(steps)
        inside = steps - cells
        # The squared way to the next step is the less likely to be gone, the longer it is.
        away = np.stack([inside**2, np.zeros_like(inside), (1 - inside) ** 2], axis=-1)
        way = sum(away[..., i, self.moves[:, i] + 1] for i in range(self.projections))
        return cells.astype(np.int64), np.argsort(way, axis=-1, kind="stable")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Ids and vectors that are complete, finite and not zero."""
    wrong = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~wrong & F.exists("vector", lambda x: x != 0)
    )


def nearest(
    vectors: DataFrame, query_every: int, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` found vectors with the largest inner product, for every vector whose id is a multiple of ``query_every``.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    id, and a query is no candidate of its own.  A query that meets too few
    candidates is compared with all vectors instead, so fewer than ``k`` rows
    mean that there are no more.  Vectors that are null or zero, or hold null or
    non-finite components, take no part; nor do null ids, or vectors whose
    length differs from that of most.
    """
    ship_library(vectors.sparkSession)
    usable = _usable(vectors, vec_id, vector)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    facts = usable.agg(F.mode(F.size("vector")).alias("size"), F.max(squares).alias("most"), F.count(F.lit(1)).alias("n")).first()
    usable = usable.where(F.size("vector") == (facts["size"] or 0))
    sample = usable.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    longest = (facts["most"] or 1.0) ** 0.5
    tables = BucketTables.fitted(_matrix(sample), longest, k, facts["n"]) if len(sample) > 1 else BucketTables(facts["size"] or 1, longest)

    def bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = tables.buckets(_matrix(batch.column(1)))
                of_table = np.repeat(np.arange(TABLES), found.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(of_table), pa.array(found.ravel())], ["table", "bucket"])

    counts = usable.mapInArrow(bucket_counts, "table long, bucket long").groupBy("table", "bucket").count()
    # The number of buckets follows from the projections, not from the data.
    blocks = {(r["table"], r["bucket"]): -(-r["count"] // BLOCK) for r in counts.collect()}
    is_query = F.pmod("vec_id", F.lit(query_every)) == 0
    found = cut_lineage(_compared(usable.withColumn("asks", is_query), tables, blocks, k, everywhere=False))
    met = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("met")).where(F.col("met") >= min(k, facts["n"] - 1))
    short = usable.where(is_query).join(met, F.col("vec_id") == F.col("query_id"), "left_anti").select(F.col("vec_id").alias("of"))
    short = cut_lineage(short.distinct())
    if not short.isEmpty():
        again = usable.join(short, F.col("vec_id") == F.col("of"), "left").withColumn("asks", F.col("of").isNotNull()).drop("of")
        found = found.unionByName(_compared(again, tables, blocks, k, everywhere=True))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _compared(vectors: DataFrame, tables: BucketTables, blocks: dict, k: int, everywhere: bool) -> DataFrame:
    """Each query's best ``k`` in every block that it visits; ``everywhere``: in all blocks of the first table."""
    whole = np.array([b for t, b in blocks if t == 0], np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send every vector to its blocks, and every query to the blocks it visits."""
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids, given, asks = part.column(0).to_numpy(), part.column(1), np.flatnonzero(part.column(2).to_numpy(False))
                matrix = _matrix(given)
                rows = [
                    (t, b, hash((t, i)) % blocks[t, b], False, at)  # ids may share a factor with the number of blocks
                    for t, own in enumerate(tables.buckets(matrix).tolist())
                    if t == 0 or not everywhere
                    for at, (b, i) in enumerate(zip(own, ids.tolist()))
                ]
                if len(asks):
                    visited = np.broadcast_to(whole, (1, len(asks), len(whole))) if everywhere else tables.probes(matrix[asks])
                    rows += [
                        (t, b, block, True, at)
                        for t, of_table in enumerate(visited.tolist())
                        for at, buckets in zip(asks.tolist(), of_table)
                        for b in buckets
                        for block in range(blocks.get((t, b), 0))
                    ]
                *key, asking, at = map(np.array, zip(*rows))
                columns = [*map(pa.array, key), pa.array(asking), pa.array(ids[at]), given.take(pa.array(at))]
                yield pa.RecordBatch.from_arrays(columns, ["table", "bucket", "block", "asks", "vec_id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Gather a block's vectors, which come first, and then rank them for its queries as they come."""
        key, ids, matrix, pending = None, None, None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([c.to_numpy(False).astype(np.int64) for c in batch.columns[:4]], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                own = (batch.column(4).to_numpy()[start:end], _matrix(batch.column(5).slice(start, end - start)))
                if tuple(keys[start, :3]) != key:
                    key, pending, matrix = tuple(keys[start, :3]), [], None
                if not keys[start, 3]:
                    pending.append(own)
                    continue
                if matrix is None and pending:
                    ids, matrix = (np.concatenate(c) for c in zip(*pending))
                if matrix is not None:
                    for at in range(0, end - start, QUERIES):
                        yield _best(own[0][at : at + QUERIES], own[1][at : at + QUERIES], ids, matrix, k)

    kind = dict(vectors.dtypes)["vector"]
    dealt = vectors.select("vec_id", "vector", "asks").mapInArrow(
        deal, f"table long, bucket long, block long, asks boolean, vec_id long, vector {kind}"
    )
    ordered = dealt.repartition("table", "bucket", "block").sortWithinPartitions("table", "bucket", "block", "asks")
    return ordered.mapInArrow(compare, "query_id long, vec_id long, score double")


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int) -> pa.RecordBatch:
    scores = queries @ matrix.T
    scores[query_ids[:, None] == ids] = -np.inf
    least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    found = []
    for query_id, query, own, limit in zip(query_ids, queries, scores, least):
        # Products are summed in the same order for every vector, so equal vectors tie exactly.
        near = np.flatnonzero((own >= limit - 1e-9 * max(1.0, abs(limit))) & (own > -np.inf)) if limit > -np.inf else np.flatnonzero(own > -np.inf)
        exact = (matrix[near] * query).sum(axis=1)
        first = np.lexsort((ids[near], -exact))[:k]
        found.append((np.full(len(first), query_id), ids[near][first], exact[first]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

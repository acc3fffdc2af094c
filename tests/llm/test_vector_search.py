"""Nearest vectors against brute force, and rows that take no part."""

import numpy as np

from wakeline.llm import vector_search


def test_recall_and_order(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1200, 16)) * rng.uniform(0.5, 2, (1200, 1))
    vectors[600:900] = vectors[0]  # many equal vectors: ties go to the smaller id
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = vector_search.nearest(table, query_every=20, k=10).toPandas()
    hits = 0
    for query, rows in got.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1200), -scores))[:10]
        hits += len(set(best) & set(rows.vec_id))
        assert list(rows.sort_values("rank")["rank"]) == list(range(1, 11))
        assert np.allclose(rows.score, scores[rows.vec_id])
    assert got.query_id.nunique() == 60 and hits >= 0.9 * 600


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (20, [-1.0, 0.1]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest(table, query_every=20).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(0, 1, 1), (0, 2, 20), (20, 1, 1), (20, 2, 0)]
    assert vector_search.nearest(table.limit(0), query_every=20).count() == 0


def test_fewer_vectors_are_compared_the_more_groups_they_form():
    rng = np.random.default_rng(6)
    shares = []
    for groups in (1, 20, 200):
        centres = rng.normal(size=(groups, 24)) * (groups > 1)
        vectors = centres[rng.integers(0, groups, 4000)] + 0.15 * rng.normal(size=(4000, 24))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        tables = vector_search.BucketTables.fitted(vectors, 1.0, 10, 10**7)
        queries = vectors[-100:]  # not those that the tables were fitted to
        visited = (tables.turns(queries, vectors) < tables.visits).any(axis=0)
        scores = queries @ vectors.T
        near = np.argsort(-scores, axis=1)[:, :10]
        assert np.take_along_axis(visited, near, axis=1).mean() >= 0.9
        shares.append(visited.mean())
    assert shares[0] > shares[1] > shares[2] and shares[2] < 0.15

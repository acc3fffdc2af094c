"""Manifest, exact search and source divergence against plain loops, on made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.llm import largest_products, merkle, source_divergence
from wakeline.llm.perfect_hash import PerfectHash, hashes


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root and, per leaf, its siblings (before, after) level by level."""
    paths, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[i : i + 2], own[i : i + 2]) for i in range(0, len(nodes), 2)]
        for run, leaves in runs:
            for place, below in enumerate(leaves):
                for leaf in below:
                    paths[leaf].append(("".join(run[:place]), "".join(run[place + 1 :])))
        nodes, own = [_hash(*run) for run, _ in runs], [sum(leaves, []) for _, leaves in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_a_plain_tree(monkeypatch, spark, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [(i, lang, _hash(str(i))) for lang, n in ((None, 1), ("", 2), ("de", 21), ("é", 5), ("z", 16)) for i in range(n)]
    rows += [(3, "de", _hash("3")), (None, "de", _hash("no id"))]
    docs = spark.createDataFrame([(*r, "x", "x") for r in rows], "id long, lang string, hash string, path string, place string")
    got = merkle.manifest(docs, "lang", "id", "hash").collect()
    langs = [None, "", "de", "z", "é"]
    groups = {l: sorted(((-1 if i is None else i, h) for i, g, h in rows if g == l)) for l in langs}
    trees = {l: _tree([h for _, h in groups[l]]) for l in langs}
    root, onward = _tree([trees[l][0] for l in langs])
    want = [
        (l, h, trees[l][0], trees[l][1][at] + onward[n], root) for n, l in enumerate(langs) for at, (_, h) in enumerate(groups[l])
    ]
    assert sorted(map(str, want)) == sorted(
        str((r.row.lang, r.row.hash, r.subroot, [tuple(p) for p in r.path], r.root)) for r in got
    )
    folded = merkle.manifest(docs, "lang", "id", "hash").select(merkle.folded(F.col("row.hash"), F.col("path")).alias("top"), "root")
    assert all(r.top == r.root for r in folded.collect())
    assert merkle.manifest(docs.limit(0), "lang", "id", "hash").count() == 0


def test_leaves_tell_nulls_and_borders_apart(spark):
    rows = [("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("-", None), ("é", "1:a")]
    leaves = spark.createDataFrame(rows, "one string, two string").select(merkle.leaf(F.col("one"), F.col("two")).alias("leaf")).collect()
    assert leaves[5].leaf == _hash("2:é", "3:1:a") and leaves[2].leaf == _hash("2:ab", "-") and len(set(leaves)) == len(rows)


@pytest.mark.parametrize("block_bytes", [2000, 8 << 20])
def test_largest_products_equal_brute_force(monkeypatch, spark, block_bytes):
    monkeypatch.setattr(largest_products, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 12)) * np.array([4, 3, 2] + [0.2] * 9) * rng.uniform(0.1, 2, (900, 1))
    vectors[300:420] = vectors[7]  # ties
    vectors[500] = 0
    vectors[600] = 1e9  # products beyond the whole numbers of a double
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, place int")
    got = largest_products.largest_products(table, query_every=50, k=7).collect()
    whole = [[int(x) for x in np.floor(v * 256)] for v in vectors]
    want = []
    for query in range(0, 900, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in enumerate(whole) if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:7], 1)]
    assert sorted(map(tuple, got)) == want


def test_odd_vectors_in_exact_search(spark):
    rows = [
        (0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [1.0]),
        (7, []), (8, [float("inf"), 0.0]), (1, [0.5, 0.5]), (50, [-1.0, 0.1]), (None, [1.0, 1.0]),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = largest_products.largest_products(table, query_every=50, k=5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [
        (0, 1, 1, 32768), (0, 2, 1, 32768), (0, 3, 3, 0), (0, 4, 50, -65536),
        (50, 1, 3, 0), (50, 2, 1, -29568), (50, 3, 1, -29568), (50, 4, 0, -65536),
    ]
    assert largest_products.largest_products(table.limit(0), query_every=50, k=5).count() == 0


def test_perfect_hash_numbers_known_terms_only():
    terms = [f"term{i}".encode() for i in range(5000)]
    table = PerfectHash(terms)
    assert sorted(table.numbers(terms, hashes(terms))) == list(range(5000))
    others = [f"other{i}".encode() for i in range(5000)]
    assert (table.numbers(others, hashes(others)) == -1).all()
    assert [table.terms[int(i)].as_py() for i in table.numbers(terms[:50], hashes(terms[:50]))] == terms[:50]
    assert len(PerfectHash([]).terms) == 0


def _divergence(rows, least, top=10):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    want = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(own):
            return {t: 1 + 10**9 * (own[t] + 2) // (sum(own[t] for t in kept) + 2 * len(kept)) for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        share = {s: shares(c) for s, c in sources.items()}
        for source, p in share.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other.encode()) for other, q in share.items() if other != source]
            own = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode()) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
                want += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(want)


@pytest.mark.parametrize("small", [False, True])
def test_divergence_equals_plain_counts(monkeypatch, spark, small):
    if small:  # many shards, several broadcasts, and sources in many tiles
        for name, value in {"SHARD_TERMS": 5, "BROADCAST_BYTES": 3000, "TILE": 3}.items():
            monkeypatch.setattr(source_divergence, name, value)
    rng = random.Random(5)
    words = ["Alpha", "beta", "GAMMA", "été", "ÉTÉ", "日本", "don't", "x1y", "İs", "zeta", "eta", "theta", "iota"]
    rows = [
        (rng.choice(["en", "de", None]), f"s{rng.randint(0, 7)}" if i % 9 else None, " ".join(rng.choices(words[: 5 + i % 9], k=rng.randint(0, 30))))
        for i in range(400)
    ]
    rows += [("en", "s1", None), ("en", "quiet", ""), ("fr", "a", "rare words"), ("fr", "b", "other ones"), ("it", "alone", "solo"), ("en", "s2", "beta " * 50_000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, n int")
    assert sorted(map(tuple, source_divergence.divergence(docs).collect())) == _divergence(rows, 10)
    assert source_divergence.divergence(docs.limit(0)).count() == 0

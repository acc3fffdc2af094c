"""How much the sources of each language differ in the terms they use.

A term is a run of letters: A to Z in either case, or any characters beyond
ASCII.  The first pass over the texts counts the documents that have each term,
exactly, and keeps the terms that enough documents of a language have.  These get
numbers from minimal perfect hashes, which are built in shards of bounded size and
sent to all workers.  The second pass then counts the kept terms by number,
in one dense array per source; rare terms never leave their task again.

If the hashes of all kept terms are too large for one broadcast, the second
pass is repeated, each time with another part of them.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.joins import small_side
from wakeline.llm.perfect_hash import PerfectHash, hashes
from wakeline.session import cut_lineage, ship_library

#: A language keeps the terms that so many of its documents have.
LEAST_DOCUMENTS = 10
#: Shares are whole numbers: parts of so many, after adding ADDED to every count.
PARTS, ADDED = 1_000_000_000, 2
#: Aimed-at terms and bytes per shard, and bytes of terms in one broadcast.
SHARD_TERMS, SHARD_BYTES, BROADCAST_BYTES = 16_384, 1 << 20, 64 << 20
#: Sources compared with each other at once.
TILE = 64
#: Characters of a text split into terms at once, terms counted by name, and dense counts a task holds.
SLICE, HELD_TERMS, HELD_COUNTS = 1 << 20, 500_000, 8_000_000

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, slice by slice."""
    letters = (text or "").encode().translate(_LETTERS)
    start = 0
    while start < len(letters):
        end = letters.find(b" ", start + SLICE)
        end = len(letters) if end < 0 else end
        yield letters[start:end].split()
        start = end


class _Counts(dict):
    """Term counts by group, and how many terms they hold in all."""

    held = 0

    def add(self, group, terms) -> None:
        own = self.setdefault(group, Counter())
        self.held -= len(own)
        own.update(terms)
        self.held += len(own)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and term, the number of these documents that have it."""
    counts = _Counts()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts.add(lang, set().union(*terms_of(text.as_py())))
            if counts.held > HELD_TERMS:
                yield from _by_name(counts)
                counts = _Counts()
    yield from _by_name(counts)


def _by_name(counts: _Counts) -> Iterator[pa.RecordBatch]:
    for lang, own in counts.items():
        terms = pa.array(list(own), pa.binary()).cast(pa.string())
        columns = [pa.array([lang] * len(own), pa.string()), terms, pa.array(list(own.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "n"])


def _kept_terms(texts: DataFrame, least: int) -> DataFrame:
    """The terms that enough documents have, dealt to shards, of which each language has a power of two."""
    counts = texts.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, n long")
    kept = cut_lineage(counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    load = F.greatest(F.count(F.lit(1)) / SHARD_TERMS, F.sum(F.octet_length("term")) / SHARD_BYTES, F.lit(1.0))
    shards = kept.groupBy(F.col("lang").alias("of")).agg(F.pow(F.lit(2), F.ceil(F.log2(load))).cast("long").alias("shards"))
    dealt = kept.join(small_side(cut_lineage(shards)), F.col("lang") == F.col("of"))
    return dealt.select("lang", "shards", F.xxhash64("term").bitwiseAND(F.col("shards") - 1).alias("shard"), "term")


def _hashed_shard(table: pa.Table) -> pa.Table:
    """The perfect hash of one shard, and its terms in the order of their numbers."""
    index = PerfectHash(table["term"].cast(pa.binary()).to_pylist())
    terms = pa.array([index.terms.cast(pa.string()).to_pylist()], pa.list_(pa.string()))
    return table.slice(0, 1).select(["lang", "shards", "shard"]).append_column("index", pa.array([pickle.dumps(index)])).append_column("terms", terms)


class Vocabulary:
    """The perfect hashes of some shards, by language."""

    def __init__(self, rows: list):
        self.shards = {r["lang"]: r["shards"] for r in rows}
        self.indexes = {(r["lang"], r["shard"]): pickle.loads(r["index"]) for r in rows}

    def find(self, lang: str, terms: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per shard that may hold some of the terms: the shard, their places in the list, and their numbers or -1."""
        if lang not in self.shards:
            return
        found = hashes(terms)
        shards = (found & np.uint64(self.shards[lang] - 1)).astype(np.int64)
        for shard in np.unique(shards).tolist():
            if (lang, shard) in self.indexes:
                at = np.flatnonzero(shards == shard)
                yield shard, at, self.indexes[lang, shard].numbers([terms[i] for i in at], found[at])


def _recount(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """How often each source uses the terms of the broadcast vocabulary, by number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, dense = _Counts(), {}
        for batch in batches:
            groups = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for group, text in zip(groups, batch.column(2)):
                for terms in terms_of(text.as_py()):
                    counts.add(group, terms)
                if counts.held > HELD_TERMS:
                    increment(counts, dense)
                    counts = _Counts()
                    if sum(map(len, dense.values())) > HELD_COUNTS:
                        yield from by_number(dense)
                        dense.clear()
        increment(counts, dense)
        yield from by_number(dense)

    def increment(counts: _Counts, dense: dict) -> None:
        for (lang, source), own in counts.items():
            amounts = np.fromiter(own.values(), np.int64, len(own))
            for shard, at, numbers in shared.value.find(lang, list(own)):
                slots = dense.setdefault((lang, source, shard), np.zeros(len(shared.value.indexes[lang, shard].terms), np.int64))
                slots[numbers[numbers >= 0]] += amounts[at][numbers >= 0]

    def by_number(dense: dict) -> Iterator[pa.RecordBatch]:
        for key, slots in dense.items():
            used = np.flatnonzero(slots)
            columns = [pa.array([k] * len(used), t) for k, t in zip(key, (pa.string(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(used), pa.array(slots[used])], ["lang", "source", "shard", "number", "n"])

    return texts.mapInArrow(count, "lang string, source string, shard long, number long, n long")


def _term_counts(texts: DataFrame, hashed: DataFrame) -> DataFrame:
    """Second pass: lang, source, shard, number and n, for every kept term that the source uses."""
    context = texts.sparkSession.sparkContext
    size = hashed.agg(F.sum(F.octet_length("index"))).first()[0] or 0
    rounds = max(1, -(-size // BROADCAST_BYTES))
    counted = []
    for number in range(rounds):
        part = hashed.where(F.pmod(F.xxhash64("lang", "shard"), F.lit(rounds)) == number)
        shared = context.broadcast(Vocabulary(part.select("lang", "shards", "shard", "index").collect()))
        counts = _recount(texts, shared).groupBy("lang", "source", "shard", "number").agg(F.sum("n").alias("n"))
        counted.append(cut_lineage(counts))
        shared.unpersist()
    return reduce(DataFrame.unionAll, counted)


def _share(count: Column, total: Column) -> Column:
    """1 + floor(PARTS * (count + ADDED) / total), exactly."""
    return F.lit(1) + F.call_function("div", F.lit(PARTS).cast("decimal(10,0)") * (count + ADDED).cast("decimal(19,0)"), total.cast("decimal(19,0)"))


def _pair_sums(table: pa.Table, size: int) -> pa.Table:
    """Sum over one shard's terms how far the sources of two tiles are apart.

    Rows with number -1 name the sources, with their share of terms they don't use.
    """
    tile, place, number, share = (table[c].to_numpy() for c in ("tile", "place", "number", "share"))
    width = table["width"][0].as_py()
    tiles = []
    for own in np.unique(tile):
        heads = (tile == own) & (number < 0)
        shares = np.ones((size, width), np.int64)
        shares[place[heads]] = share[heads][:, None]
        used = (tile == own) & (number >= 0)
        shares[place[used], number[used]] = share[used]
        tiles.append((own * size + np.sort(place[heads]), shares[np.sort(place[heads])]))
    (rows, first), (columns, second) = tiles[0], tiles[-1]
    sums = np.array([((second - own) ** 2 // (second + own)).sum(axis=1) for own in first]).reshape(-1)
    a, b = np.repeat(rows, len(columns)), np.tile(columns, len(rows))
    if len(tiles) > 1:
        a, b, sums = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(sums, 2)
    other = a != b
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * int(other.sum()), pa.string()), "a": a[other], "b": b[other], "value": sums[other]})


def divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least: int = LEAST_DOCUMENTS, top: int = 10
) -> DataFrame:
    """Compare the sources of each language by their shares of the kept terms.

    Returns lang, source, part, item, value and rank.  Part ``pair`` has every
    other source of the language, with the distance summed over all kept terms;
    part ``term`` has the ``top`` terms that the source uses more than the language
    as a whole.  Larger values rank first, and items in the order of their UTF-8 bytes
    where values are equal.  The distance of two shares p and q is
    floor((p - q)^2 / (p + q)), in exact whole numbers.

    Null texts, languages and sources count as empty ones.  Every row is a
    document, also where ids repeat; other columns are ignored.  A language without
    kept terms has pairs with value 0, and an empty table gives an empty one.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    hashed = cut_lineage(
        _kept_terms(texts, least)
        .groupBy("lang", "shard")
        .applyInArrow(_hashed_shard, "lang string, shards long, shard long, index binary, terms array<string>")
    )
    counts = _term_counts(texts, hashed)
    groups = _groups(texts, hashed, counts)
    parts = _distances(groups, hashed, counts).unionAll(_own_terms(groups, hashed, counts, top))
    ranks = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return parts.withColumn("rank", F.row_number().over(ranks))


def _groups(texts: DataFrame, hashed: DataFrame, counts: DataFrame) -> DataFrame:
    """Every source of a language, with its number in the language, its total and the language's."""
    kept = hashed.groupBy(F.col("lang").alias("l")).agg(F.sum(F.size("terms")).alias("kept"))
    totals = counts.groupBy(F.col("lang").alias("of"), F.col("source").alias("by")).agg(F.sum("n").alias("n"))
    of_lang = Window.partitionBy("lang")
    n, added = F.coalesce("n", F.lit(0)), ADDED * F.coalesce("kept", F.lit(0))
    return cut_lineage(
        texts.select("lang", "source").distinct()
        .join(kept, F.col("lang") == F.col("l"), "left")
        .join(totals, (F.col("lang") == F.col("of")) & (F.col("source") == F.col("by")), "left")
        .select(
            "lang",
            "source",
            (F.row_number().over(of_lang.orderBy("source")) - 1).cast("long").alias("id"),
            F.count(F.lit(1)).over(of_lang).alias("sources"),
            (n + added).alias("total"),
            (F.sum(n).over(of_lang) + added).alias("lang_total"),
        )
    )


def _distances(groups: DataFrame, hashed: DataFrame, counts: DataFrame) -> DataFrame:
    """Part ``pair``: tiles of sources against each other, shard by shard."""
    shards = hashed.select(F.col("lang").alias("of"), "shard", F.size("terms").alias("width"))
    facts = groups.join(shards, F.col("lang") == F.col("of"), "left").select(
        "lang", F.coalesce("shard", F.lit(0)).alias("shard"), F.coalesce("width", F.lit(0)).alias("width"), "source", "id", "sources", "total"
    )
    facts = small_side(cut_lineage(facts))
    heads = facts.select("lang", "shard", "width", "id", "sources", F.lit(-1).cast("long").alias("number"), _share(F.lit(0), F.greatest("total", F.lit(1))).alias("share"))
    used = counts.join(facts, ["lang", "shard", "source"]).select(
        "lang", "shard", "width", "id", "sources", "number", _share(F.col("n"), F.col("total")).alias("share")
    )
    size = TILE
    tile = F.floor(F.col("id") / size)
    others = F.explode(F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / size)))
    dealt = heads.unionAll(used).select("lang", "shard", "width", tile.alias("tile"), (F.col("id") % size).alias("place"), "number", "share", others.alias("other"))
    sums = (
        dealt.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
        .groupBy("lang", "shard", "low", "high")
        .applyInArrow(lambda table: _pair_sums(table, size), "lang string, a long, b long, value long")
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"))
    )
    names = small_side(groups.select("lang", "id", "source"))
    named = sums.join(names.withColumnRenamed("id", "a"), ["lang", "a"]).join(
        names.withColumnRenamed("id", "b").withColumnRenamed("source", "item"), ["lang", "b"]
    )
    return named.select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def _own_terms(groups: DataFrame, hashed: DataFrame, counts: DataFrame, top: int) -> DataFrame:
    """Part ``term``: the terms a source uses more than its language does."""
    same_term = Window.partitionBy("lang", "shard", "number")
    p, q = _share(F.col("n"), F.col("total")), _share(F.col("in_lang"), F.col("lang_total"))
    above = (
        counts.withColumn("in_lang", F.sum("n").over(same_term))
        .join(small_side(groups), ["lang", "source"])
        .select("lang", "source", "shard", "number", p.alias("p"), q.alias("q"))
        .where("p > q")
    )
    names = hashed.select("lang", "shard", F.posexplode("terms").alias("number", "item"))
    best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return (
        above.join(names, ["lang", "shard", "number"])
        .select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= top)
        .drop("place")
    )

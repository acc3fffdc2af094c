"""Passages that earlier documents already have, by relative Lempel-Ziv parsing.

The reference of a document is every document with a smaller id.  Documents are
read in blocks.  Each block indexes its phrases of ``window`` words by hash, and
the index is cut by hash range, so that one task per range holds a slice of
every block's index and finds, for each phrase, whether a smaller document has
it.  With these answers a document is parsed greedily: a factor starts at the
first phrase that the reference has and goes on as long as the reference has the
next phrase; the phrases that cross from one factor into the next are checked
as well.  The words of the factors are the repeated ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import ship_library

#: Words in a phrase.
WINDOW = 13
#: Words in a block.
BLOCK_WORDS = 2_000_000
#: Text bytes per slice of the index (about two and a half million phrases), and per group of documents parsed together.
SLICE_BYTES = 16_000_000
#: Word hashes a worker remembers before it starts afresh.
WORD_CACHE = 500_000

_SENT_BYTES = 7  # of a phrase's hash; its slice tells the rest
_LAST_ID = (1 << 63) - 1


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def phrase_hashes(words: list[bytes], window: int = WINDOW) -> np.ndarray:
    """A 64-bit hash for every phrase of ``window`` words, in text order."""
    count = len(words) - window + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    if len(_word_hashes) > WORD_CACHE:
        _word_hashes.clear()
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    factors = np.random.default_rng(13).integers(1 << 62, size=window, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    phrases = np.zeros(count, np.uint64)
    for i, factor in enumerate(factors):
        phrases += (hashes[i : i + count] ^ (hashes[i : i + count] >> np.uint64(29))) * factor
    return phrases ^ (phrases >> np.uint64(32))


def factors(repeated: np.ndarray, window: int = WINDOW) -> list[tuple[int, int]]:
    """Parse a document greedily: word spans (start, end) of its factors.

    ``repeated`` says of each phrase whether the reference has it.  A factor goes
    on while the next phrase is repeated too; factors that touch or overlap,
    because phrases across their boundary are repeated, come out as one.
    """
    edges = np.flatnonzero(np.diff(np.r_[False, repeated, False]))
    spans: list[tuple[int, int]] = []
    for start, end in zip(edges[::2].tolist(), (edges[1::2] + window - 1).tolist()):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


def _index_block(keys: list[int], ids: list[int], phrases: list[np.ndarray], slices: int) -> pa.RecordBatch:
    """Index entries of one block by slice, and the phrases already settled inside the block.

    Of each phrase only the smallest document of the block is sent on, so a
    phrase that most documents share costs one entry per block.  Different
    documents that share the smallest id are all sent, as none settles another.
    """
    doc_of = np.repeat(np.arange(len(ids)), [len(p) for p in phrases])
    hashes, id_of = np.concatenate(phrases), np.array(ids, np.int64)[doc_of]
    order = np.lexsort((id_of, hashes))
    starts = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]]) if len(order) else order
    least = np.repeat(id_of[order][starts], np.diff(np.r_[starts, len(order)]))
    settled = np.zeros(len(hashes), bool)
    settled[order] = id_of[order] > least
    # Rows with the same key are the same document, so the first one speaks for all.
    first_row = np.zeros(len(keys), bool)
    first_row[np.unique(np.array(keys, np.int64), return_index=True)[1]] = True
    new = np.r_[True, (hashes[order][1:] != hashes[order][:-1]) | (doc_of[order][1:] != doc_of[order][:-1])][: len(order)]
    sent = np.sort(order[new & (id_of[order] == least) & first_row[doc_of[order]]])

    # Documents are told apart by the slice first, so each record is one run of the sorted entries.
    slice_of = ((hashes[sent] >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
    by_slice = np.argsort(slice_of, kind="stable")
    sent, slice_of = sent[by_slice], slice_of[by_slice]
    rows = []
    for part in np.split(np.arange(len(sent)), np.flatnonzero(np.diff(slice_of)) + 1) if len(sent) else []:
        docs, counts = np.unique(doc_of[sent[part]], return_counts=True)
        low = hashes[sent[part]].view(np.uint8).reshape(-1, 8)[:, :_SENT_BYTES].tobytes()
        rows.append((int(slice_of[part[0]]), _pack(docs, keys), _pack(docs, ids), counts.astype("<u4").tobytes(), low))
    ends = np.cumsum([len(p) for p in phrases])
    by_group: dict[int, list[tuple[int, bytes]]] = {}
    for doc, end in enumerate(ends.tolist()):
        own = settled[end - len(phrases[doc]) : end]
        if own.any():
            runs = np.flatnonzero(np.diff(np.r_[False, own, False])).astype(np.uint64).tobytes()
            by_group.setdefault(keys[doc] % slices, []).append((keys[doc], runs))
    for group, found in by_group.items():
        rows.append((group, _pack(range(len(found)), [k for k, _ in found]), None, *_joined([r for _, r in found])))
    columns = list(zip(*rows)) or [[]] * 5
    kinds = [pa.int64(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["slice", "keys", "ids", "counts", "data"])


def _pack(docs, values: list[int]) -> bytes:
    return np.array([values[d] for d in docs], np.int64).tobytes()


def _joined(parts: list[bytes]) -> tuple[bytes, bytes]:
    """How many 64-bit numbers each part has, and the parts in a row."""
    return np.array([len(p) // 8 for p in parts], "<u4").tobytes(), b"".join(parts)


def _look_up(entries: pa.Table, slices: int) -> pa.Table:
    """One slice: which documents have phrases that a smaller document of any block has.

    Answers for documents that are parsed together share a row: their keys, and
    per key the hashes of repeated phrases, or runs of phrases settled before (exact).
    """
    settled, sent = entries.filter(entries["ids"].is_null()), entries.filter(entries["ids"].is_valid())
    rows = [(group, True, *found) for group, *found in zip(*(settled[c].to_pylist() for c in ("slice", "keys", "counts", "data")))]
    if sent.num_rows:
        joined = {c: b"".join(sent[c].to_pylist()) for c in ("keys", "ids", "counts", "data")}
        counts = np.frombuffer(joined["counts"], "<u4")
        hashes = np.zeros((len(joined["data"]) // _SENT_BYTES, 8), np.uint8)
        hashes[:, :_SENT_BYTES] = np.frombuffer(joined.pop("data"), np.uint8).reshape(-1, _SENT_BYTES)
        hashes = hashes.view(np.uint64).ravel()
        ids = np.repeat(np.frombuffer(joined["ids"], np.int64), counts)
        order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])
        least = np.minimum.reduceat(ids[order], starts)
        repeated = order[ids[order] > np.repeat(least, np.diff(np.r_[starts, len(order)]))]
        keys, hashes = np.repeat(np.frombuffer(joined["keys"], np.int64), counts)[repeated], hashes[repeated]
        order = np.lexsort((keys, keys % slices))
        keys, hashes = keys[order], hashes[order]
        ends = [*(np.flatnonzero(np.diff(keys % slices)) + 1), len(keys)]
        for start, end in zip([0, *ends], ends):
            if end > start:
                first = np.flatnonzero(np.r_[True, np.diff(keys[start:end]) != 0])
                sizes = np.diff(np.r_[first, end - start]).astype("<u4")
                group = int(keys[start] % slices)
                rows.append((group, False, keys[start:end][first].tobytes(), sizes.tobytes(), hashes[start:end].tobytes()))
    columns = list(zip(*rows)) or [[]] * 5
    kinds = [pa.int64(), pa.bool_(), *[pa.binary()] * 3]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["group", "exact", "keys", "counts", "data"])


def _by_key(answers: pa.Table) -> dict[int, tuple[list[np.ndarray], list[np.ndarray]]]:
    """Per document key its repeated phrases by hash, and its settled runs."""
    found: dict[int, tuple[list, list]] = {}
    for exact, keys, counts, data in zip(*(answers[c].to_pylist() for c in ("exact", "keys", "counts", "data"))):
        parts = np.split(np.frombuffer(data, np.uint64), np.cumsum(np.frombuffer(counts, "<u4"))[:-1])
        for key, part in zip(np.frombuffer(keys, np.int64).tolist(), parts):
            found.setdefault(key, ([], []))[exact].append(part)
    return found


def _repeated(words: list[bytes], known: list[np.ndarray], runs: list[np.ndarray], window: int) -> np.ndarray:
    """Which phrases of a document the answers name."""
    phrases = phrase_hashes(words, window)
    repeated = np.zeros(len(phrases), bool)
    if known:
        repeated |= np.isin(phrases & np.uint64((1 << 8 * _SENT_BYTES) - 1), np.concatenate(known))
    for ends in runs:
        for start, end in ends.reshape(-1, 2).tolist():
            repeated[start:end] = True
    return repeated


def remove_repeated(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut out every word of a phrase that also occurs in a document with a smaller id.

    Returns doc_id, n_words, n_removed, spans (word start and end of each cut)
    and kept_text (the words left, joined by one space), one row per input row.
    Words are separated by ASCII white space.  Null and short texts keep all
    their words.  A null id counts as larger than any other; rows with equal ids
    are no reference for each other.
    """
    return _parsed(docs, window, doc_id, text, "spans array<struct<start:int,end:int>>, kept_text string", _cut)


def removal_digests(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """As :func:`remove_repeated`, with the SHA-256 of the kept text (kept_sha256) in place of spans and text."""
    return _parsed(docs, window, doc_id, text, "kept_sha256 string", _digest)


def _cut(spans: list[tuple[int, int]], kept: bytes) -> tuple:
    return [{"start": a, "end": b} for a, b in spans], kept.decode()


def _digest(spans: list[tuple[int, int]], kept: bytes) -> tuple:
    return (hashlib.sha256(kept).hexdigest(),)


def _parsed(docs: DataFrame, window: int, doc_id: str, text: str, columns: str, result) -> DataFrame:
    ship_library(docs.sparkSession)
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    ).withColumn("key", F.xxhash64("doc_id", "text"))
    slices = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, phrases, held = [], [], [], 0
        for batch in batches:
            for doc, words, key in zip(*batch.columns):
                keys.append(key.as_py())
                ids.append(_LAST_ID if doc.as_py() is None else doc.as_py())
                phrases.append(phrase_hashes(words.as_py().encode().split(), window))
                held += len(phrases[-1])
                if held > BLOCK_WORDS:
                    yield _index_block(keys, ids, phrases, slices)
                    keys, ids, phrases, held = [], [], [], 0
        if keys:
            yield _index_block(keys, ids, phrases, slices)

    def look_up(entries: pa.Table) -> pa.Table:
        return _look_up(entries, slices)

    def parse(group: pa.Table, answers: pa.Table) -> pa.Table:
        found, out = _by_key(answers), []
        for doc, body, key in zip(*(group[c] for c in ("doc_id", "text", "key"))):
            words = body.as_py().encode().split()
            spans = factors(_repeated(words, *found.get(key.as_py(), ([], [])), window), window)
            kept, at = [], 0
            for start, end in spans:
                kept += words[at:start]
                at = end
            kept += words[at:]
            out.append((doc.as_py(), len(words), len(words) - len(kept), *result(spans, b" ".join(kept))))
        columns = list(zip(*out)) or [[]] * len(schema)
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    entries = rows.mapInArrow(index, "slice long, keys binary, ids binary, counts binary, data binary")
    answers = entries.groupBy("slice").applyInArrow(
        look_up, "group long, exact boolean, keys binary, counts binary, data binary"
    )
    grouped = rows.withColumn("group", F.pmod("key", F.lit(slices))).groupBy("group")
    kinds = {
        "spans": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
        "kept_text": pa.string(),
        "kept_sha256": pa.string(),
    }
    names = ["spans", "kept_text"] if result is _cut else ["kept_sha256"]
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), *[(n, kinds[n]) for n in names]])
    return grouped.cogroup(answers.groupBy("group")).applyInArrow(parse, f"doc_id long, n_words long, n_removed long, {columns}")

"""SentencePiece encoding and decoding, exact for merge-type (BPE) models.

A text is cut where no piece of the vocabulary can reach across.  Each segment
is then encoded by backtracking: take the longest matching piece, accept it
only if it is compatible with the piece before it, and fall back to shorter
pieces otherwise, remembering positions from which no encoding goes on.  Two
neighbouring pieces are compatible if merging their joined text gives the same
two pieces again.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from wakeline.session import ship_library

SPACE = "▁"
#: Segments and piece pairs a worker remembers before it starts afresh (about 50 MB), and the longest such segment.
SEGMENT_CACHE, PAIR_CACHE = 150_000, 150_000
LONGEST_REMEMBERED = 64

_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class PieceModel:
    """Vocabulary, merge scores and caches of one model file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, trainer = proto.normalizer_spec, proto.trainer_spec
        kinds = {p.type for p in proto.pieces}
        if (
            trainer.model_type != trainer.BPE
            or not trainer.byte_fallback
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not rules.add_dummy_prefix
            or not kinds <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError("only merge-type models with byte fallback and unchanged text are supported")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.begin, self.end = (next(i for i, p in enumerate(proto.pieces) if p.piece == x) for x in ("<s>", "</s>"))
        self.texts = [p.piece.replace(SPACE, " ").encode() if p.type == _NORMAL else b"" for p in proto.pieces]
        for byte, i in self.byte_ids.items():
            self.texts[i] = bytes([byte])
        self.texts[next(i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN)] = " ⁇ ".encode()

        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("this vocabulary has pieces that reach across words")
        breaks = "".join(c for c in "\n\r\t" if not any(c in piece for piece in self.ids))
        self.segments = re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|[{breaks or SPACE}]").findall

        self.matcher = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1 and self.merge(piece) == [piece]:  # others never come out of merging
                self.matcher.add_word(piece, len(piece))
        self.matcher.make_automaton()
        self.shorter = {piece: self._next_shorter(piece) for piece in self.matcher}
        self.packed = {piece: _packed([self.ids[piece]]) for piece in self.ids}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.encoded = _Segments(self)

    def merge(self, text: str) -> list[str]:
        """Join neighbours, best score first and leftmost among equals, until no pair is a piece."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives the same two pieces again; remembered in ``pairs``."""
        if len(self.pairs) >= PAIR_CACHE:
            self.pairs.clear()
        known = self.pairs[left, right] = self.merge(left + right) == [left, right]
        return known

    def _next_shorter(self, piece: str) -> int:
        """Length of the next shorter piece that starts the given one."""
        return next(n for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.matcher)

    def pieces(self, segment: str) -> list[str]:
        """The one sequence of pieces whose neighbours are all compatible."""
        end = len(segment)
        longest = [1] * end  # a character outside the vocabulary stands alone
        for last, length in self.matcher.iter(segment):
            longest[last + 1 - length] = length  # matches end ever later, so the longest comes last
        pairs, shorter = self.pairs, self.shorter
        failed = 0  # bit p: no encoding of the rest starts at p
        taken: list[str] = []
        at, length = 0, longest[0]
        while at < end:
            after = at + length
            piece = segment[at:after]
            if not failed >> after & 1:
                fits = not taken or pairs.get((taken[-1], piece))
                if fits is None:
                    fits = self.compatible(taken[-1], piece)
                if fits:
                    taken.append(piece)
                    at = after
                    length = longest[at] if at < end else 0
                    continue
            length = shorter.get(piece, 0)
            while not length:
                failed |= 1 << at
                piece = taken.pop()
                at -= len(piece)
                length = shorter.get(piece, 0)
        return taken

    def encode(self, text: str) -> bytes:
        """Ids of a text with begin and end, as little-endian unsigned 32-bit integers."""
        body = b""
        if text:
            self.encoded.make_room()
            body = b"".join(map(self.encoded.__getitem__, self.segments(SPACE + text.replace(" ", SPACE))))
        return _packed([self.begin]) + body + _packed([self.end])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that form no character become replacement characters."""
        text = b"".join(map(self.texts.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


class _Segments(dict):
    """Packed ids by segment, encoded when first asked for; segments not asked for lately are forgotten."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.older: dict[str, bytes] = {}

    def __missing__(self, segment: str) -> bytes:
        packed = self.older.pop(segment, None)
        if packed is None:
            known, byte_ids = self.model.packed, self.model.byte_ids
            pieces = self.model.pieces(segment)
            packed = b"".join([known.get(p) or _packed(byte_ids[b] for b in p.encode()) for p in pieces])
        if len(segment) <= LONGEST_REMEMBERED:
            self[segment] = packed
        return packed

    def make_room(self) -> None:
        if len(self) > SEGMENT_CACHE // 2:
            self.older = dict(self)
            self.clear()


def _packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


_worker_models: dict[str, PieceModel] = {}


def _model_here(name: str, shared: Broadcast) -> PieceModel:
    """This worker's model with its caches, kept from task to task."""
    if name not in _worker_models:
        _worker_models.clear()
        _worker_models[name] = PieceModel(shared.value)
    return _worker_models[name]


def encode_documents(
    docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text with begin and end ids, and decode the ids again.

    Returns doc_id, ids (packed little-endian unsigned 32-bit integers) and
    decoded, one row per input row.  A null text counts as empty; a null
    doc_id stays null; repeated rows are encoded each; other columns are ignored.
    """
    return _per_text(docs, model_file, doc_id, text, "ids binary, decoded string", _with_decoded)


def encoding_digests(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of ids and SHA-256 digests of its packed ids and decoded text.

    Rows and nulls are treated as in :func:`encode_documents`.
    """
    return _per_text(docs, model_file, doc_id, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)


def _with_decoded(model: PieceModel, text: str) -> tuple:
    ids = model.encode(text)
    return ids, model.decode(ids)


def _digests(model: PieceModel, text: str) -> tuple:
    ids = model.encode(text)
    decoded = model.decode(ids).encode()
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()


def _per_text(docs: DataFrame, model_file: str, doc_id: str, text: str, columns: str, of_text) -> DataFrame:
    spark = docs.sparkSession
    ship_library(spark)
    definition = Path(model_file).read_bytes()
    shared, name = spark.sparkContext.broadcast(definition), hashlib.sha256(definition).hexdigest()
    names = [c.split()[0] for c in columns.split(", ")]
    kinds = [{"binary": pa.binary(), "string": pa.string(), "long": pa.int64()}[c.split()[1]] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model_here(name, shared)
        for batch in batches:
            # A few texts at a time, so results with whole texts stay small.
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [of_text(model, t.as_py() or "") for t in part.column(1)]
                values = [pa.array(v, kind) for v, kind in zip(zip(*found), kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0), *values], ["doc_id", *names])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, {columns}")

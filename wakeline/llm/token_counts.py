"""Token counts per document without shuffling words.

The tokenizer drops white space, so a text's tokens are those of its
white-space separated words.  Counting therefore is a lookup per word, in two
tiers: a broadcast table with the token counts of the most frequent words of
the corpus, and a cache in every worker for the words outside it, which the
tokenizer encodes once per worker.  Texts never leave the task that read them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wakeline.session import ship_library

#: Words in the broadcast table, so its size has a fixed bound (about 1 MB).
FREQUENT_WORDS = 20_000
#: Longer words are left to the worker caches, which keeps the table compact.
LONGEST_FREQUENT_WORD = 40
#: Words a worker remembers before it starts afresh (about 100 MB).
WORKER_CACHE_WORDS = 600_000
#: Sketches of frequent words are merged in this many groups before the last merge.
SKETCH_GROUPS = 64


def frequent_words(docs: DataFrame, text: str = "text", limit: int = FREQUENT_WORDS) -> list[str]:
    """The most frequent words over all texts, from one sketch per task.

    Frequencies are approximate; they decide where a word is looked up, never its count.
    """
    words = docs.select(F.explode(F.split(F.col(text), r"[ \t\n\r]+")).alias("word"))
    words = words.where(F.length("word").between(1, LONGEST_FREQUENT_WORD))
    merged = (
        words.groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("part"))
        .agg(F.expr(f"approx_top_k_accumulate(word, {2 * limit})").alias("sketch"))
        .groupBy(F.lit("all"))  # gives no row, not an empty sketch, for an empty corpus
        .agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {2 * limit}), {limit})").alias("top"))
    )
    return [entry["item"] for row in merged.collect() for entry in row["top"]]


class WordLengths(dict):
    """Token counts by word; unknown words are encoded in one batch."""

    def __init__(self, tokenizer_json: str, known: dict[str, int]):
        super().__init__(known)
        self.known = known
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > WORKER_CACHE_WORDS:
            self.clear()
            self.update(self.known)
            new = [w for w in words if w not in self]
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.update(zip(part, map(len, encoded)))

    def count(self, text: str) -> int:
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        try:
            return sum(map(self.__getitem__, words))
        except KeyError:
            self.learn(set(words))
            return sum(map(self.__getitem__, words))


_worker_lengths: dict[str, WordLengths] = {}


def _lengths_here(name: str, shared: Broadcast) -> WordLengths:
    """This worker's lengths for a tokenizer, kept from task to task."""
    if name not in _worker_lengths:
        _worker_lengths.clear()
        _worker_lengths[name] = WordLengths(*shared.value)
    return _worker_lengths[name]


def token_counts(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Count the tokens of every text as the tokenizer itself does.

    Returns doc_id, n_bytes (UTF-8) and n_tokens, one row per input row.  A
    null text counts as empty and gives zeros; a null doc_id stays null;
    repeated rows are counted each; other columns are ignored.  Begin, end and
    padding tokens are not added; special strings inside a text are handled as
    the tokenizer does by default.  Only tokenizers that drop white space fit.
    """
    spark = docs.sparkSession
    ship_library(spark)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    lengths = WordLengths(definition, {"": 0})
    if lengths.tokenizer.encode("a b\nc", add_special_tokens=False).ids != [
        i for w in "abc" for i in lengths.tokenizer.encode(w, add_special_tokens=False).ids
    ]:
        raise ValueError("this tokenizer keeps white space, so its tokens can't be counted word by word")
    lengths.learn(set(frequent_words(docs, text)))
    shared = spark.sparkContext.broadcast((definition, dict(lengths)))
    name = hashlib.sha256(definition.encode()).hexdigest()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths_here(name, shared)
        for batch in batches:
            texts = batch.column(1)
            tokens = [lengths.count(t.as_py() or "") for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(text).alias("text"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
    )
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")

"""The operators applied to a folder of delivered tables, with production settings.

Every query takes (spark, tables_dir) and returns one row per document, or per
found pair, with counts and digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import (
    exact_copies,
    largest_products,
    merkle,
    mixture,
    personal_data,
    repeated_passages,
    secrets,
    sentence_pieces,
    simhash,
    source_divergence,
    token_counts,
    toxicity,
    vector_search,
)

#: Documents with more tokens don't fit the context of a training sequence.
CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _places(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and bytes of each document, and whether it exceeds the training context."""
    docs = _table(spark, tables_dir, "documents")
    counted = token_counts.token_counts(docs, _tokenizer("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding."""
    return vector_search.nearest(_table(spark, tables_dir, "embeddings"), query_every=20, k=20)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    mixed = mixture.mix(_table(spark, tables_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).cast("long")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, from a model that never saw the held-out third of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.train(toxicity.labelled_sample(docs, labels.where(~_held_out("doc_id"))))
    scored = toxicity.score_documents(docs.select("doc_id", "text"), model)
    return scored.select(
        F.col("row.doc_id").alias("doc_id"),
        F.coalesce(_held_out("row.doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_copies(_table(spark, tables_dir, "documents"), shingle_words=3, distance=2)


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and digests of each document's SentencePiece ids and of the text they decode to."""
    return sentence_pieces.encoding_digests(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which of its exact copies stays and how many there are."""
    return exact_copies.mark_copies(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("row")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document has personal data or terms that reveal it."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    counts = [_count("base", kind) for kind in personal_data.PATTERNS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_places(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _places(F.concat("base", "terms")).alias("spans"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document has passwords, keys or other secrets."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"] != "literal")
    counts = [_count("spans", kind) for kind in secrets.KINDS[:3]]
    return found.select(
        "doc_id", *counts, F.sha2(_places(fixed).cast("binary"), 256).alias("base_sha256"), _places(F.col("spans")).alias("spans")
    )


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the rest."""
    return repeated_passages.removal_digests(_table(spark, tables_dir, "documents"))


def source_divergence_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each of them apart."""
    return source_divergence.divergence(_table(spark, tables_dir, "documents"))


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with exactly the largest products, for every fiftieth embedding."""
    return largest_products.largest_products(_table(spark, tables_dir, "embeddings"), query_every=50, k=5)


def tamper_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle proof for each document, and whether it tells documents that were changed afterwards.

    The change, one more character in ``n_chars``, is made to about a seventh of the documents.
    """
    docs = _table(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def leaf(n_chars: Column) -> Column:
        return merkle.leaf(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    now = F.when(changed & F.col("n_chars").isNotNull(), leaf(F.col("n_chars") + 1))
    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), now.alias("now"))
    proven = merkle.manifest(leaves, "lang", "doc_id", "leaf").select("row.*", "subroot", "path", "root")
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.digest(merkle.siblings(F.col("path"))).alias("proof_sha256"),
        merkle.folded(F.coalesce("now", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))

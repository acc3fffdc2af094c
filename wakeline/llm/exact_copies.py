"""Exact duplicates by content sort.

Texts are range-partitioned on their normalised bytes by sampled splitters and
sorted within each range, so equal texts lie next to each other.  Comparing
full neighbouring texts then gives the groups; the smallest id of each stays.

A text's sort key starts with its first characters and a hash of the whole, so
that splitters stay short.  A text that makes up more than a fraction of all
rows is dealt to many ranges; only those few texts need a second, tiny merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.session import cut_lineage

#: A text held by more than 1 / FREQUENT_SHARE of the rows is dealt to many ranges.
FREQUENT_SHARE = 200
#: Number of ranges' worth of sort keys for such a text.
SPREAD = 1024
#: Leading characters in the sort key.
KEY_CHARS = 32


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _frequent(keyed: DataFrame) -> list[int]:
    """Hashes of the texts that may hold more than the given share of all rows (a bounded list)."""
    sketch = keyed.agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(hash, {FREQUENT_SHARE}, {20 * FREQUENT_SHARE})").alias("top")
    ).first()
    return [e["item"] for e in sketch["top"] or [] if e["count"] * FREQUENT_SHARE > max(sketch["n"], 1000)]


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group equal texts and say which row of each group stays.

    Returns per input row: row (all its columns as a struct), doc_id, keep_id
    (smallest id of the group), group_size, kept and text_sha256 (of the
    normalised text).  A null text counts as empty.  Null ids sort last, so
    keep_id is null only if the whole group has none.  Of rows that repeat the
    smallest id, one is kept.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("row"))
    identifier, content = F.col("row")[doc_id].cast("long"), normalised(F.col("row")[text])
    frequent = _frequent(keyed.select(F.xxhash64(content).alias("hash")))
    key = ["start", "hash"]
    keyed = keyed.withColumns({
        "start": F.substring(content, 1, KEY_CHARS),
        "hash": F.xxhash64(content),
    })
    if frequent:
        key.append("part")
        part = F.pmod(F.xxhash64(identifier), F.lit(SPREAD))
        keyed = keyed.withColumn("part", F.when(F.col("hash").isin(frequent), part).otherwise(0))
    same = Window.partitionBy(*key, "content")
    marked = (
        keyed.repartitionByRange(*key)
        .withColumns({"doc_id": identifier, "content": content})
        .withColumn("place", F.row_number().over(same.orderBy(F.col("doc_id").asc_nulls_last())))
        .withColumns({"keep_id": F.min("doc_id").over(same), "group_size": F.count(F.lit(1)).over(same)})
        .select(
            "row",
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("place") == 1).alias("kept"),
            F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256"),
            F.col("hash").isin(frequent).alias("split"),
        )
    )
    if frequent:
        marked = _merge_parts(cut_lineage(marked))
    return marked.select("row", "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _merge_parts(marked: DataFrame) -> DataFrame:
    """Put together the groups of the few frequent texts, which were sorted in parts."""
    whole = (
        marked.where("split AND kept")
        .groupBy(F.col("text_sha256").alias("of"))
        .agg(F.min("keep_id").alias("first_id"), F.sum("group_size").alias("size"))
    )
    joined = marked.join(F.broadcast(whole), marked.text_sha256 == whole.of, "left")  # a row per frequent text
    return joined.select(
        "row",
        "doc_id",
        F.coalesce("first_id", "keep_id").alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"),
        (F.col("kept") & (F.col("of").isNull() | F.col("keep_id").eqNullSafe(F.col("first_id")))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The input rows without exact copies: of equal texts, the row with the smallest id stays."""
    return mark_copies(docs, doc_id, text).where("kept").select("row.*")

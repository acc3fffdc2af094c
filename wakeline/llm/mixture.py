"""Mixing sources to target weights by Pareto order sampling.

Every source has a target size in words.  Dividing it by the size of the source
gives how many copies of each document to expect.  The whole copies are certain.
For the rest each document has an inclusion probability; documents are ranked
by the odds of a random number divided by the odds of that probability, and the
first ones are taken until the source's remaining words are filled.  The sample
thus has a fixed size, and a rerun takes the same documents.

Ranks are never sorted whole: the place where a source is full is found through
word totals per rank range, first coarse, then fine, then among the few
documents of one fine range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.joins import small_side
from wakeline.session import cut_lineage

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: All targets together, as a share of all words.
TOTAL_SHARE = 1.5
#: By default a document's chances grow with this power of its size: long texts train long contexts.
LENGTH_POWER = 0.25
#: Preferences are rounded to so many steps per power of e, so that few different ones are left.
LIKING_STEPS = 50
#: Most copies of one document.
MOST_COPIES = 2
#: Ranks are 48-bit numbers, looked at in steps of this many bits.
STEP_BITS, STEPS = 12, 2
RANK_BITS = 48


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _numbered(sources: DataFrame) -> DataFrame:
    """Number the sources from 0 in code point order, null last, range by range."""
    ranged = sources.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("range", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"))  # a row per task
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("range").alias("of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(F.col("source").asc_nulls_last())) - 1
    return ranged.join(offsets, F.col("range") == F.col("of")).withColumn("place", place + F.col("offset"))


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE) -> DataFrame:
    """Target words per source: source, source_size, target.

    ``sized`` has source and size.  The total is shared by weight; a target stops
    at MOST_COPIES times its source's size, and what is above is shared again
    among the others until none is above.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = cut_lineage(_numbered(sources).select("source", "source_size", weight.alias("weight")))
    most = F.col("source_size") * float(MOST_COPIES)
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full_before = 0.0, -1
    while True:  # the level only rises, and each round fills at least one more source
        full = most <= F.col("weight") * level
        sums = sources.agg(
            F.count(F.when(full, 1)).alias("full"),
            F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("weight"),
        ).first()
        if sums["full"] == full_before or not sums["weight"]:
            break
        full_before, level = sums["full"], (total - sums["given"]) / sums["weight"]
    target = F.when(full, most).otherwise(F.col("weight") * level)
    return sources.select("source", "source_size", F.least(target, most).alias("target"))


def mix(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    preference: str | None = None,
    seed: int = 7,
) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns per input row: row (all its columns as a struct), doc_id, size
    (words), source_size, target and copies (0 to MOST_COPIES).  Each source's
    taken words differ from its target by less than one document, or the rows that repeat it.
    ``preference`` names a positive column that raises a document's chances
    within its source; without it they grow with the LENGTH_POWER of its size.

    Null texts have no words and are never repeated; null sources form one
    source; rows with the same id and text share their random number, so of
    such repeated rows all or none get one more copy.
    """
    size = word_count(F.col(text))
    liking = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.pow(F.greatest(size, F.lit(1)), F.lit(LENGTH_POWER))
    random = (F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.col(text), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    decided = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        size.alias("size"),
        F.exp(F.round(F.ln(liking) * LIKING_STEPS) / LIKING_STEPS).alias("liking"),
        random.alias("random"),
    )
    sized = cut_lineage(decided.select("doc_id", "source", "size", "liking", "random"))  # without texts
    targets = source_targets(sized)
    targets = _shared_rates(sized, targets)
    ranked = _with_rank(sized, small_side(targets))
    limits = cut_lineage(_rank_limits(ranked, targets))
    chosen = _with_rank(decided, small_side(limits))  # texts stay where they are unless there are very many sources
    copies = F.col("certain") + F.when(F.col("rank") <= F.col("last_rank"), 1).otherwise(0)
    return chosen.select("row", "doc_id", "size", "source_size", "target", copies.cast("int").alias("copies"))


def _shared_rates(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Each source's rate at which its documents fill the target, none of them above MOST_COPIES.

    The best liked documents reach MOST_COPIES first.  What they leave is shared
    among the others, which gives the rate once it keeps all of these below.
    """
    sources = small_side(targets.select(F.col("source").alias("from"), F.col("target").alias("aim")))
    alike = sized.groupBy("source", "liking").agg(F.sum("size").alias("size")).join(sources, F.col("source").eqNullSafe(F.col("from")))
    liked_first = Window.partitionBy("source").orderBy(F.col("liking").desc())
    full = F.coalesce(F.sum("size").over(liked_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum(F.col("size") * F.col("liking")).over(liked_first.rowsBetween(0, Window.unboundedFollowing))
    shared = alike.withColumn("shared", (F.col("aim") - MOST_COPIES * full) / F.nullif(others, F.lit(0.0)))
    fits = F.when(F.col("shared") * F.col("liking") <= MOST_COPIES, F.col("liking"))
    rates = shared.groupBy(F.col("source").alias("of")).agg(
        # Without a fit all documents are full; a source without words takes none.
        F.coalesce(F.max_by("shared", fits), F.when(F.sum("size") > 0, MOST_COPIES / F.min("liking")), F.lit(0.0)).alias("shared")
    )
    return cut_lineage(
        targets.join(rates, F.col("source").eqNullSafe(F.col("of"))).select("source", "source_size", "target", F.col("shared").alias("rate"))
    )


def _with_rank(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the certain copies and the Pareto rank among candidates for one more (null for others)."""
    sources = sources.withColumnRenamed("source", "from")
    joined = rows.join(sources, F.col("source").eqNullSafe(F.col("from")), "left").drop("from")
    expected = F.least(F.col("rate") * F.col("liking"), F.lit(float(MOST_COPIES)))
    certain = F.floor(expected + 1e-12)
    chance = F.greatest(expected - certain, F.lit(0.0))
    ratio = (F.col("random") / (1 - F.col("random"))) / (chance / (1 - chance))
    rank = F.floor(ratio / (1 + ratio) * float((1 << RANK_BITS) - 1))
    return joined.withColumns({"certain": certain, "rank": F.when((chance > 0) & (F.col("size") > 0), rank)})


def _rank_limits(ranked: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the last rank that still gets one more copy."""
    places = ranked.groupBy(F.col("source").alias("of")).agg(F.sum(F.col("certain") * F.col("size")).alias("given"))
    found = targets.join(places, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), (F.col("target") - F.col("given")).alias("missing"), F.lit(0).cast("long").alias("range")
    )
    candidates = ranked.where("rank IS NOT NULL").select("source", "rank", "size")
    for step in range(1, STEPS + 2):
        shift = RANK_BITS - step * STEP_BITS if step <= STEPS else 0
        inside = F.shiftright("rank", RANK_BITS - (step - 1) * STEP_BITS) == F.col("range")
        sums = (
            candidates.join(small_side(cut_lineage(found)), F.col("source").eqNullSafe(F.col("of")) & inside)
            .groupBy("source", F.shiftright("rank", shift).alias("range"))
            .agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
        )
        upward = Window.partitionBy("source").orderBy("range")
        sums = sums.withColumn("filled", F.sum("words").over(upward))
        # The range in which the missing words are reached, or the last one if they never are.
        reached = F.struct(F.col("filled") < F.col("missing"), F.when(F.col("filled") < F.col("missing"), -F.col("range")).otherwise(F.col("range")))
        found = sums.groupBy(F.col("source").alias("of")).agg(
            F.min_by("range", reached).alias("range"),
            F.min_by(F.col("missing") - F.col("filled") + F.col("words"), reached).alias("missing"),
            F.min_by("words", reached).alias("words"),
        )
    # The document that crosses the target is taken if that comes closer to it.
    last = F.when(F.col("missing") * 2 >= F.col("words"), F.col("range")).otherwise(F.col("range") - 1)
    limits = found.select("of", last.alias("last_rank"))
    return targets.join(limits, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: the input rows, each as often as it is taken."""
    taken = mix(docs, doc_id, text, source)
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")

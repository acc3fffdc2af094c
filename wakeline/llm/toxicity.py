"""A toxicity classifier that doesn't mind which group a text mentions.

Words and word beginnings that are typical of toxic texts are features of a
logistic model.  For every labelled text that mentions a group, a counterfactual
text names another group in its place, and training penalises any difference
between the two scores, so a neutral mention of a group doesn't raise a score.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import cut_lineage, ship_library

#: About so many labelled texts are used for fitting; the rest would change little.
TRAINING_TEXTS = 15_000
#: Features kept, by how surely they tell toxic texts, and the least such z-score.
FEATURES, LEAST_Z = 4000, 2.5
#: Lengths of word beginnings used as features beside whole words.
BEGINNINGS = (4, 5, 6)
#: Strength of the counterfactual and of the sparsity penalty, and steps of descent.
COUNTERFACTUAL, SPARSITY, STEPS = 1.0, 2e-5, 1500
#: Texts with at least this score are rejected as toxic.
THRESHOLD = 0.7
#: Words a worker remembers before it starts afresh.
WORD_CACHE = 150_000

#: Names of groups; each is swapped for the next one of the same form.
GROUP_FORMS = (
    (
        "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists",
        "immigrants", "refugees", "africans", "asians", "europeans", "americans", "mexicans",
        "arabs", "latinos", "latinas", "gays", "lesbians",
    ),
    (
        "woman", "man", "muslim", "christian", "jew", "hindu", "buddhist", "atheist",
        "immigrant", "refugee", "african", "asian", "european", "american", "mexican",
        "arab", "latino", "latina",
    ),
    ("jewish", "islamic", "catholic", "protestant", "arabic", "hispanic", "female", "male"),
    ("gay", "lesbian", "straight", "transgender", "black", "white", "deaf", "blind", "disabled"),
)
SWAPS = {name: forms[(i + 1) % len(forms)] for forms in GROUP_FORMS for i, name in enumerate(forms)}

_words = re.compile(r"\w+").findall


def _features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def _swapped(words: set[str]) -> set[str]:
    """The words with every group replaced by the next one of the same form."""
    return {SWAPS.get(w, w) for w in words}


@dataclass
class ToxicityModel:
    """Feature weights and bias; the score of a text depends on which features occur in it."""

    bias: float
    weights: dict[str, float]
    seen: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def score(self, text: str) -> float:
        if len(self.seen) > WORD_CACHE:
            self.seen.clear()
        found: set[str] = set()
        for word in set(_words(text.lower())):
            known = self.seen.get(word)
            if known is None:
                known = self.seen[word] = tuple(f for f in _features(word) if f in self.weights)
            found.update(known)
        return float(_sigmoid(self.bias + sum(sorted(self.weights[f] for f in found))))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts each feature occurs."""
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(*batch.columns):
            words = set(_words((text.as_py() or "").lower()))
            counts[toxic.as_py()].update({f for w in words for f in _features(w)})
        for toxic, counter in enumerate(counts):
            numbers = pa.array(counter.values(), pa.int64())
            zero = pa.array(np.zeros(len(counter), np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(counter.keys(), pa.string()), *((zero, numbers) if toxic else (numbers, zero))],
                ["feature", "clean", "toxic"],
            )


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit the model to rows of text and toxic (0 or 1), a sample of at most some ten thousands.

    Null texts count as empty.  With labels of one class only, or none, every
    text gets the share of toxic labels, or 0.
    """
    ship_library(labelled.sparkSession)
    sample = cut_lineage(labelled.select("text", F.col("toxic").cast("int").alias("toxic")))
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(float("inf") if toxic else float("-inf"), {})

    def log_odds(column: str, total: int):
        return F.log((F.col(column) + 0.5) / (total - F.col(column) + 0.5))

    z = (log_odds("toxic", toxic) - log_odds("clean", clean)) / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    telling = (
        sample.mapInArrow(_class_counts, "feature string, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("clean + toxic >= 3")
        .select("feature", z.alias("z"))
        .where(F.col("z") >= LEAST_Z)
        .orderBy(F.col("z").desc(), "feature")
        .limit(FEATURES)
    )
    names = sorted({r["feature"] for r in telling.collect()} | {f for g in SWAPS for f in _features(g)})
    place = {name: i for i, name in enumerate(names)}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Feature numbers of each text, and of its counterfactual if it has one."""
        for batch in batches:
            own, other = [], []
            for text in batch.column(0):
                words = set(_words((text.as_py() or "").lower()))
                both = [words, _swapped(words) if words & SWAPS.keys() else set()]
                for into, of in zip((own, other), both):
                    into.append(sorted({place[f] for w in of for f in _features(w) if f in place}))
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(own, kind), pa.array(other, kind)], ["toxic", "own", "other"]
            )

    table = sample.mapInArrow(rows, "toxic int, own array<int>, other array<int>").toArrow()
    weights, bias = _fit(table, len(names))
    return ToxicityModel(bias, {n: float(w) for n, w in zip(names, weights) if w})


class _Sparse:
    """Rows of feature numbers."""

    def __init__(self, lists: pa.ChunkedArray, size: int):
        lists = lists.combine_chunks()
        self.columns = lists.flatten().to_numpy()
        self.rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        self.count, self.size = len(lists), size

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.count)

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, errors[self.rows], self.size)


def _fit(table: pa.Table, size: int) -> tuple[np.ndarray, float]:
    """Accelerated proximal descent on log loss, counterfactual penalty and sparsity penalty."""
    own, toxic = _Sparse(table["own"], size), table["toxic"].to_numpy().astype(float)
    has_other = table["other"].combine_chunks().value_lengths().to_numpy() > 0
    other = _Sparse(table["other"], size)
    n, weights, bias = len(toxic), np.zeros(size), 0.0
    # Toxic texts are rarer, so each counts for more.
    care = np.where(toxic > 0, ((n - toxic.sum()) / toxic.sum()) ** 0.5, 1.0)
    ahead, ahead_bias, pace = weights, bias, 1.0
    widest = max(1, np.bincount(own.rows, minlength=n).max()) + 1
    rate = 1 / (care.max() * widest / 4 + 4 * COUNTERFACTUAL * widest * has_other.mean())
    for _ in range(STEPS):
        score = own.times(ahead)
        error = care * (_sigmoid(score + ahead_bias) - toxic) / n
        gap = 2 * COUNTERFACTUAL * np.where(has_other, score - other.times(ahead), 0) / n
        slope = own.back(error + gap) - other.back(gap)
        stepped = ahead - rate * slope
        stepped = np.sign(stepped) * np.maximum(np.abs(stepped) - rate * SPARSITY, 0)
        stepped_bias = ahead_bias - rate * error.sum()
        quicker = (1 + (1 + 4 * pace**2) ** 0.5) / 2
        push = (pace - 1) / quicker
        ahead, ahead_bias = stepped + push * (stepped - weights), stepped_bias + push * (stepped_bias - bias)
        weights, bias, pace = stepped, stepped_bias, quicker
    return weights, float(bias)


def labelled_sample(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """About ``texts`` labelled documents at most (text, toxic), the same ones in every run."""
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").alias("of"), "toxic")
    share = texts / max(labels.count(), texts)
    picked = labels.where(F.pmod(F.xxhash64("of"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # The sample's size is bounded by ``texts``, so every task can have it.
    return docs.join(F.broadcast(picked), F.col("doc_id") == F.col("of")).select("text", "toxic")


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add each text's score (0 to 1) to the input: row (all its columns as a struct) and score.

    Null texts are scored as empty; repeated rows each get their score.
    """
    ship_library(docs.sparkSession)
    bias, weights = model.bias, model.weights

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityModel(bias, weights)
        for batch in texts:
            yield batch.fillna("").map(own.score).astype(float)

    return docs.select(F.struct(*docs.columns).alias("row"), scores(F.col(text)).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """The input rows whose text scores below the threshold."""
    return score_documents(docs, model, text).where(F.col("score") < threshold).select("row.*")

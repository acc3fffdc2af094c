"""Personal data in texts, and the terms that give it away.

Mail addresses, network addresses, card numbers and phone numbers are found by
their form.  Removing them is not enough if a term near them, such as a user
name, tells as much: over the whole corpus, the documents that have a term and
those that also have a certain address or number next to it show how likely the
term reveals it.  Terms above a disclosure threshold are marked as well, in the
documents that hold what they reveal.

Everything is expressed with built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.joins import small_side
from wakeline.session import cut_lineage

#: What may stand in front of a mail address, so that each run of characters is tried once.
_NEW_RUN = r"(?:\G|(?<![A-Za-z0-9._%+-]))"
PATTERNS = {
    "email": _NEW_RUN + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A term reveals an entity if at least this share of the documents with the term have the entity near it,
SHARE = 0.5
#: which tells at least so many bits about it,
BITS = 4.0
#: in at least this many different contexts.
CONTEXTS = 3
#: Characters on either side of an entity that count as near, and the shortest term.
NEAR, SHORTEST_TERM = 60, 4

#: Matches whose places are added up at once, and characters looked at around a match.
GROUP, STRETCH = 256, 1024

_SPAN = "struct<kind:string,start:int,end:int,value:string>"
_WORDS = r"[^\p{L}\p{N}_]+"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _only_valid(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed only once, however often it occurs."""
    return F.transform(F.array(value), use)[0]


def _pieces(text: Column, pattern: Column) -> Column:
    """The text cut at all matches of a pattern: each gap and the match after it (null after the last gap)."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))


def _located(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of a pattern with their places (characters from 0, end exclusive)."""
    return _once(_pieces(text, pattern), lambda pieces: _placed(pieces, kind))


def _placed(pieces: Column, kind: str) -> Column:
    # A list grows by copying it, so places are added up in groups, which keeps texts with very many matches fast.
    starts = F.sequence(F.lit(1), F.size(pieces), F.lit(GROUP))
    groups = F.transform(starts, lambda at: F.slice(pieces, at, GROUP))
    none = F.array().cast(f"array<{_SPAN}>")

    def length(piece: Column) -> Column:
        return F.length(piece["gap"]) + F.coalesce(F.length(piece["value"]), F.lit(0))

    def add_group(so_far: Column, group: Column) -> Column:
        size = F.aggregate(group, F.lit(0), lambda total, piece: total + length(piece))
        placed = F.struct(so_far["at"].alias("at"), group.alias("pieces"))
        return F.struct((so_far["at"] + size).alias("at"), F.concat(so_far["groups"], F.array(placed)).alias("groups"))

    def add(so_far: Column, piece: Column) -> Column:
        begin = so_far["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(span)).alias("found"))

    placed_groups = "array<struct<at:int,pieces:array<struct<gap:string,value:string>>>>"
    no_groups = F.struct(F.lit(0).alias("at"), F.array().cast(placed_groups).alias("groups"))
    placed = F.aggregate(groups, no_groups, add_group, lambda done: done["groups"])
    located = F.flatten(
        F.transform(placed, lambda g: F.aggregate(g["pieces"], F.struct(g["at"].alias("at"), none.alias("found")), add, lambda done: done["found"]))
    )
    return F.when(F.size(pieces) > 1, F.filter(located, lambda s: s["value"].isNotNull()))


def base_spans(text: Column) -> Column:
    """Spans (kind, start, end, value) of all addresses and numbers, by kind as listed and then start."""
    cues = {"email": "@", "ip": ".", "phone": "+"}
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    found = []
    for kind, pattern in PATTERNS.items():
        located = _only_valid(kind, _located(text, F.lit(pattern), kind))
        possible = F.contains(text, F.lit(cues[kind])) if kind in cues else F.lit(True)
        found.append(F.coalesce(F.when(possible, located), empty))
    return F.concat(*found)


def without_spans(text: Column) -> Column:
    """The text with blanks in place of its addresses and numbers, so that all places stay the same."""

    def blanked(kind: str) -> Callable[[Column], Column]:
        def piece(p: Column) -> Column:
            value = F.when(_valid(kind, p["value"]), F.repeat(F.lit(" "), F.length(p["value"]))).otherwise(p["value"])
            return F.concat(p["gap"], F.coalesce(value, F.lit("")))

        return lambda t: F.array_join(F.transform(_pieces(t, F.lit(PATTERNS[kind])), piece), "")

    for kind in PATTERNS:
        text = _once(text, blanked(kind))
    return text


def _stretches(text: Column) -> Column:
    """The text in stretches that overlap by NEAR characters, and its length: places are found fast in these."""
    starts = F.sequence(F.lit(0), F.length(text), F.lit(STRETCH))
    parts = F.transform(starts, lambda at: F.substring(text, at + 1, F.lit(STRETCH + NEAR)))
    return F.struct(parts.alias("parts"), F.length(text).alias("length"))


def _part(cut: Column, start: Column, length: Column) -> Column:
    """At most NEAR characters of a text given in stretches."""
    return F.substring(F.get(cut["parts"], F.floor(start / STRETCH).cast("int")), start % STRETCH + 1, length)


def _near_words(cut: Column, span: Column) -> Column:
    """Distinct words within NEAR characters of a span, without those that this limit may have cut off."""
    words = F.split(_context(cut, span), _WORDS)
    cut_before = (span["start"] > NEAR).cast("int")
    cut_after = (cut["length"] > span["end"] + NEAR).cast("int")
    return F.array_distinct(F.slice(words, cut_before + 1, F.greatest(F.size(words) - cut_before - cut_after, F.lit(0))))


def _context(cut: Column, span: Column) -> Column:
    before = _part(cut, F.greatest(F.lit(0), span["start"] - NEAR), F.least(F.lit(NEAR), span["start"]))
    return F.lower(F.concat_ws(" ", before, _part(cut, span["end"], F.lit(NEAR))))


def revealing_terms(spotted: DataFrame) -> DataFrame:
    """Terms and the entities they reveal: entity, term.

    ``spotted`` has key, text and spans per document.  Documents are counted
    once per term; contexts that repeat word for word count once.  A word of the
    entity itself, such as the user name of an address, is counted where it
    stands outside all addresses and numbers.
    """
    loose = spotted.where(F.size("spans") > 0).withColumn("loose", without_spans(F.col("text")))

    def near_span(cut: Column, span: Column) -> Column:
        entity = F.lower(span["value"])
        # Words of the entity itself only tell something where they stand outside all addresses and numbers.
        others = F.filter(_near_words(cut["text"], span), lambda w: (F.length(w) >= SHORTEST_TERM) & ~F.contains(entity, w))
        own = F.filter(_near_words(cut["loose"], span), lambda w: (F.length(w) >= SHORTEST_TERM) & F.contains(entity, w))
        context = F.xxhash64(_context(cut["text"], span))
        return F.struct(entity.alias("entity"), context.alias("context"), F.concat(others, own).alias("terms"))

    cut = F.struct(_stretches(F.col("text")).alias("text"), _stretches(F.col("loose")).alias("loose"))
    near = _once(cut, lambda c: F.transform("spans", lambda span: near_span(c, span)))
    words, loose_words = (F.split(F.lower(c), _WORDS) for c in ("text", "loose"))
    held = cut_lineage(
        loose.select("key", near.alias("near"), F.array_except(words, loose_words).alias("inside"))
    )
    near = held.select("key", F.inline("near"))
    pairs = near.select("key", "entity", "context", F.explode("terms").alias("term"))
    own = F.contains("entity", F.col("term"))
    joint = cut_lineage(
        pairs.groupBy("entity", "term", "context").agg(F.count_distinct("key").alias("docs"))
        .groupBy("entity", "term")
        .agg(F.sum("docs").alias("together"), F.count(F.lit(1)).alias("contexts"))
        .where(F.col("contexts") >= CONTEXTS)
    )
    # At least as many documents have a term as have it near any entity.  Where these alone are
    # too many for the share, the term can't reveal the entity and needs no count over all texts.
    near_any = pairs.groupBy(F.col("term").alias("near_term"), own.alias("near_own")).agg(F.count_distinct("key").alias("near_any"))
    joint = cut_lineage(
        joint.join(near_any, (F.col("term") == F.col("near_term")) & (own == F.col("near_own")))
        .where(F.col("together") >= SHARE * F.col("near_any"))
        .drop("near_term", "near_own", "near_any")
    )
    terms = small_side(cut_lineage(joint.select(F.col("term").alias("wanted")).distinct()))
    with_term = (
        spotted.select(F.explode(F.array_distinct(F.split(F.lower("text"), _WORDS))).alias("word"))
        .join(terms, F.col("word") == F.col("wanted"))
        .groupBy("wanted")
        .agg(F.count(F.lit(1)).alias("with_term"))
    )
    with_entity = near.groupBy(F.col("entity").alias("of")).agg(F.count_distinct("key").alias("with_entity"))
    only_inside = held.select(F.explode("inside").alias("inside")).groupBy("inside").agg(F.count(F.lit(1)).alias("only_inside"))
    documents = spotted.count()
    not_loose = F.when(own, F.coalesce("only_inside", F.lit(0))).otherwise(0)
    share = F.col("together") / (F.col("with_term") - not_loose)
    return (
        joint.join(with_term, F.col("term") == F.col("wanted"))
        .join(with_entity, F.col("entity") == F.col("of"))
        .join(only_inside, F.col("term") == F.col("inside"), "left")
        .where((share >= SHARE) & (F.log2(share * documents / F.col("with_entity")) >= BITS))
        .select("entity", "term")
    )


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its addresses and numbers, and the terms that reveal them.

    Returns doc_id, text, base (spans by form) and terms (spans of kind term), a
    span being kind, start, end and value; one row per input row.  Places count
    characters from 0, the end exclusive.  Null texts count as empty.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    spotted = rows.withColumn("spans", base_spans(F.col("text")))
    revealing = cut_lineage(revealing_terms(spotted))
    entities = spotted.select("key", F.explode("spans.value").alias("value"))
    owned = (
        entities.join(small_side(revealing), F.lower("value") == F.col("entity"))
        .groupBy(F.col("key").alias("of"))
        .agg(F.collect_set("term").alias("words"))  # terms near the entities of one document
    )
    owned = small_side(cut_lineage(owned))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}_])(?:"), F.array_join("words", "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    joined = spotted.join(owned, F.col("key") == F.col("of"), "left")
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    loose = F.when(F.size("spans") > 0, without_spans(F.col("text"))).otherwise(F.col("text"))
    terms = F.coalesce(F.when(F.col("words").isNotNull(), _located(loose, pattern, "term")), none)
    return joined.select("doc_id", "text", F.col("spans").alias("base"), terms.alias("terms"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span generalised to its kind in brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def replace(so_far: Column, span: Column) -> Column:
        before = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        put = F.concat(so_far["done"], before, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        later = span["start"] >= so_far["at"]
        return F.struct(
            F.when(later, span["end"]).otherwise(so_far["at"]).alias("at"), F.when(later, put).otherwise(so_far["done"]).alias("done")
        )

    rest = lambda end: F.concat(end["done"], F.substring(text, end["at"] + 1, F.length(text)))
    return F.aggregate(ordered, start, replace, rest)


def sanitise(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and the text with all personal data and revealing terms generalised."""
    found = find_personal_data(docs, doc_id, text)
    return found.select("doc_id", redacted(F.col("text"), F.concat("base", "terms")).alias("text"))

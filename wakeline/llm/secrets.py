"""Secrets in texts and source code, found by what they are assigned to.

Three fixed forms are always reported: values after words like password or
token, cloud access keys, and long hexadecimal strings.  Beyond these, the text
is read as source or configuration syntax: every assignment gives a name and a
literal, or a name and another name, whose literal then counts as assigned too.
A literal is reported if the names it ends up under sound like secrets and it
looks random enough.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import ship_library

KINDS = ("assign", "access", "hex", "literal")
#: Points by part of a target's name; a literal needs LEAST_SCORE points with its randomness.
SENSITIVE_NAMES = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "token": 2,
    "apikey": 3, "privatekey": 3, "accesskey": 3, "signingkey": 3, "auth": 2, "bearer": 2, "key": 1,
}
LEAST_SCORE = 5.0
#: A literal's characters have this much information each before they give full points; letters
#: mixed with digits need only this share of what so short a literal can have.
FULL_BITS, FULL_SHARE = 3.5, 0.8
#: Long literals whose runs of like characters are at most this long on average read like no words.
WORDLESS_RUN = 3.5
#: Shortest literal, and how far left of an assignment sign its name may start.
LEAST_LITERAL, LONGEST_NAME = 8, 80

_CUES = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_SIGN = re.compile(r":=|=>|=+|:")
_NAME = re.compile(r"""([A-Za-z_][A-Za-z0-9_.-]*)["'\]]{0,2}[ \t]*$""")
#: A quoted value may hold escaped quotes; if it then never ends, its backslashes are ordinary characters.
_VALUE = re.compile(
    r"""[ \t]*(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|"([^"\n]*)"|'([^'\n]*)'|([A-Za-z0-9+/_.=$@!%&*~-]+))"""
)
_RUN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: Whole literals that stand for a value given elsewhere, like ${NAME}, $NAME, {{name}}, {name}, $(command) or
#: <name>, or several of these in a row, and whole literals made of filler words.
_PLACEHOLDER = re.compile(
    r"""(?:(?:\$?\{\{[^{}]*\}\}|\$?\{[\w.]*\W{0,2}\}|\$[A-Za-z_][A-Za-z]*[0-9]*(?:_[A-Za-z]*[0-9]*)*|\$\([^()]*\)|<[^<>]*>)[:/@.]*)++
    |(?=.*(?:example|changeme|placeholder|x{4}|\*{3}))
    (?:example|change|me|placeholder|x{4,}|your|my|the|here|password|secret|token|api|access|key|value|[0-9_\W])++""",
    re.IGNORECASE | re.VERBOSE,
)


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, number of the kind, end) of the fixed forms, leftmost and not overlapping per kind."""
    spans = []
    lowered = text.lower()
    if any(cue in lowered for cue in _CUES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def assignments(text: str) -> Iterator[tuple[str, str, int, int, bool]]:
    """Name, value, place of the value and whether it is quoted, for everything that reads like an assignment."""
    done = 0
    for sign in _SIGN.finditer(text):
        if sign.start() < done:
            continue
        name = _NAME.search(text, max(done, sign.start() - LONGEST_NAME), sign.start())
        value = name and _VALUE.match(text, sign.end())
        if value:
            group = value.lastindex
            done = value.end()
            yield name[1], value[group], value.start(group), value.end(group), group < 5


def _name_points(name: str) -> int:
    plain = re.sub(r"[^a-z0-9]", "", name.lower())
    return max((points for part, points in SENSITIVE_NAMES.items() if part in plain), default=0)


def _randomness(literal: str) -> float:
    """0 to 4.5 points: information per character, with mixed kinds of characters counting for more.

    The last 1.5 points are for long literals without words, so that they suffice under any sensitive name.
    """
    counts = Counter(literal)
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    kinds = sum(bool(re.search(kind, literal)) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    mixed = re.search("[A-Za-z]", literal) and re.search("[0-9]", literal)
    full = min(FULL_BITS, FULL_SHARE * math.log2(len(literal))) if mixed else FULL_BITS
    runs = _RUN.findall(literal)
    long = len(literal) >= 16
    wordless = long and mixed and sum(map(len, runs)) <= WORDLESS_RUN * len(runs)
    return min(1.0, bits / full) * (min(3, kinds + 0.5 * long) + 1.5 * bool(wordless))


def sensitive_literals(text: str) -> list[tuple[int, int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    lowered = text.lower()
    if not any(name in lowered for name in ("pass", "pwd", "secret", "cred", "token", "key", "auth", "bearer")):
        return []
    literals: dict[str, list[tuple[str, int, int]]] = {}
    found = set()
    for name, value, start, end, quoted in assignments(text):
        # A bare word that was assigned before stands for the literals it holds.
        held = [(value, start, end)] if quoted or value not in literals else literals[value]
        literals[name] = held
        points = _name_points(name)
        for literal, start, end in held if points else ():
            if len(literal) >= LEAST_LITERAL and " " not in literal and not _PLACEHOLDER.fullmatch(literal):
                if points + _randomness(literal) >= LEAST_SCORE:
                    found.add((start, 3, end))
    return sorted(found)


def uncovered(spans: list[tuple[int, int, int]], fixed: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans that lie in none of the fixed ones; both are sorted by start."""
    left, at, reached = [], 0, 0
    for span in spans:
        while at < len(fixed) and fixed[at][0] <= span[0]:
            reached = max(reached, fixed[at][2])
            at += 1
        if span[2] > reached:
            left.append(span)
    return left


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All secrets of every text: doc_id and spans (kind, start, end), by start and then kind.

    Places count characters from 0, the end exclusive.  Kinds are assign, access
    and hex (fixed forms) and literal (by assigned name, where no fixed form
    covers it).  Null texts have none; one row per input row.
    """
    ship_library(docs.sparkSession)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(1):
                body = value.as_py() or ""
                fixed = fixed_forms(body)
                more = uncovered(sensitive_literals(body), fixed)
                found.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(fixed + more)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")

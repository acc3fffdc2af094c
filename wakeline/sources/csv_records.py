"""CSV files of any size, each read by many tasks, also where texts contain line breaks.

A line break ends a record unless it stands inside quotes, which depends on all
quotes before it.  So the lines are stored once, in blocks as they were
read.  A first pass tells, for every block, whether it ends inside quotes
if it starts outside them, and if it starts inside.  Put together in
the order of a file's blocks, these answers tell where each block really starts; the few
lines that belong to a record of the block before are handed back to it.  A
second pass then parses all blocks on their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_library

#: A quoted text that goes on for so many characters in the next block has no closing quote.
LONGEST_TEXT = 1 << 20
#: Records in one Arrow batch.
BATCH = 10_000

_QUOTED = r'"((?:[^"]++|"")*+)'
_FIELD = re.compile(rf',(?:{_QUOTED}"([^,]*)|([^,]*))')
_ENDS = pa.schema([
    ("file", pa.string()), ("block", pa.int64()), ("outside", pa.bool_()), ("inside", pa.bool_()), ("header", pa.string()), ("head", pa.string()),
])
_COMPLETE = re.compile(rf'(?:,(?:{_QUOTED}"[^,]*|(?!")[^,]*))*+')


def unclosed(line: str, inside: bool = False) -> bool:
    """Whether a line that starts outside or inside quotes ends inside them."""
    return not _COMPLETE.fullmatch(f',"{line}' if inside else f",{line}")


def fields(record: str) -> list[str]:
    """The fields of a whole record; quotes only count in fields that start with one."""
    record = record.removesuffix("\r")
    if '"' not in record:
        return record.split(",")
    return [plain or quoted.replace('""', '"') + rest for quoted, rest, plain in _FIELD.findall(f",{record}")]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Rows of one block at a time (its file and start come first), and whether a new block starts."""
    current = None
    for batch in batches:
        keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        start = 0
        while start < len(keys):
            end = start + 1
            while end < len(keys) and keys[end] == keys[start]:
                end += 1
            yield keys[start] != current, batch.slice(start, end - start)
            current, start = keys[start], end


class _Block:
    """What the first pass learns about a block."""

    def __init__(self, file: str, block: int):
        self.file, self.block = file, block
        self.ends = [False, True]  # inside quotes at the end, if the start is outside or inside
        self.header: list[str] = []
        self.head: list[str] = []  # lines up to the first closing quote
        self.size, self.header_left, self.head_left = 0, block == 0, True

    def take(self, lines: pa.Array) -> None:
        for line in lines.to_pylist() if self.header_left or self.head_left else ():
            if self.header_left:
                self.header.append(line)
                self.header_left = unclosed("\n".join(self.header))
            if self.head_left:
                self.head.append(line)
                self.size += len(line) + 1
                closed = not unclosed(line, True)
                self.head_left = not closed and self.size <= LONGEST_TEXT
                if not closed and not self.head_left:
                    self.head = []
            if not (self.header_left or self.head_left):
                break
        for line in lines.filter(pc.match_substring(lines, '"')).to_pylist():
            self.ends = [unclosed(line, inside) for inside in self.ends]

    def row(self) -> pa.RecordBatch:
        head = None if self.head_left or not self.head else "\n".join(self.head)
        values = [self.file, self.block, *self.ends, "\n".join(self.header), head]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _ENDS.types)], names=_ENDS.names)


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own = None
    for new, part in _blocks(batches):
        if new:
            if own:
                yield own.row()
            own = _Block(part.column(0)[0].as_py(), part.column(1)[0].as_py())
        own.take(part.column(2))
    if own:
        yield own.row()


def _starts(blocks: pd.DataFrame) -> pd.DataFrame:
    """Put a file's blocks together: whether each starts inside quotes, and what ends its last record."""
    blocks = blocks.sort_values("block")
    inside, starts = False, []
    for row in blocks.itertuples():
        starts.append(inside)
        if inside and row.head is None:
            raise ValueError(f"a quote before byte {row.block} of {row.file} is never closed")
        inside = row.inside if inside else row.outside
    heads = [head if start else None for start, head in zip(starts, blocks["head"])]
    return pd.DataFrame({
        "of": blocks["file"], "at": blocks["block"], "inside": starts, "header": blocks["header"].iloc[0], "ending": [*heads[1:], None],
    })


def _parse(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Records of all blocks, with the columns in the given order."""
    rows: list[list] = []
    waiting: list[str] = []  # lines of a record that isn't complete
    place: list[int | None] | None = None
    name = ending = None
    skipping = False

    def finish(record: str) -> None:
        nonlocal place
        found = fields(record)
        if place is None:
            names = {c.strip("\ufeff "): i for i, c in enumerate(found)}
            place = [names.get(c) for c in columns]
        elif record not in ("", "\r"):
            rows.append([name, *(found[i] if i is not None and i < len(found) else None for i in place)])

    def batch() -> pa.RecordBatch:
        filled = [pa.array(c, pa.string()) for c in zip(*rows)]
        rows.clear()
        return pa.RecordBatch.from_arrays(filled, ["source_file", *columns])

    def end_block() -> None:
        if waiting:
            finish("\n".join([*waiting, *([ending] if ending is not None else [])]))
            waiting.clear()

    for new, part in _blocks(batches):
        if new:
            end_block()
            name, inside, header, ending = (part.column(i)[0].as_py() for i in (3, 4, 5, 6))
            place, skipping = None, bool(inside)
            if part.column(1)[0].as_py() > 0:
                finish(header)
        for line in part.column(2).to_pylist():
            if skipping:
                skipping = unclosed(line, True)
            elif waiting:
                waiting.append(line)
                if '"' in line and not unclosed(line, True):
                    finish("\n".join(waiting))
                    waiting.clear()
            elif '"' in line and unclosed(line):
                waiting.append(line)
            else:
                finish(line)
            if len(rows) >= BATCH:
                yield batch()
    end_block()
    if rows:
        yield batch()


def read_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The named columns of all CSV files in ``path`` as text, and ``source_file``, the name of the file.

    Each file's first record names its columns, which may stand in any order and
    number; missing ones are null.  Records end in LF or CR LF outside quotes;
    texts keep their own line breaks.  Empty lines are skipped.  A file delivered
    in parts lies in a folder ``source_file=<name>``, each part with a header.
    """
    ship_library(spark)
    found = spark.read.text(path)
    schema = "value string, source_file string" if "source_file" in found.columns else "value string"
    name = F.col("source_file") if "source_file" in found.columns else F.col("_metadata.file_name")
    lines = spark.read.schema(schema).text(path, lineSep="\n")
    # Both passes have to see the same blocks, and Spark may cut the files anew on every read.
    stored = cut_lineage(
        lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value", name.alias("name"))
    )
    ends = stored.select("file", "block", "value").mapInArrow(_block_ends, "file string, block long, outside boolean, inside boolean, header string, head string")
    starts = cut_lineage(ends.groupBy("file").applyInPandas(_starts, "of string, at long, inside boolean, header string, ending string"))
    # At most a row for each block that isn't a file of its own.
    known = F.broadcast(starts.where("at > 0 OR ending IS NOT NULL"))
    blocks = stored.join(known, (F.col("file") == F.col("of")) & (F.col("block") == F.col("at")), "left")
    return blocks.select("file", "block", "value", "name", "inside", "header", "ending").mapInArrow(
        lambda batches: _parse(batches, columns), ", ".join(f"{c} string" for c in ["source_file", *columns])
    )

"""Minimal perfect hashing: every known term gets a number of its own, without gaps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Places per term on each level; more make fewer levels but larger tables.
ROOM = 1.5
#: Terms left after this many levels share a 64-bit hash and are looked up by name.
MOST_LEVELS = 40


def hashes(terms: list[bytes]) -> np.ndarray:
    """The terms' 64-bit hashes, the same that Spark's ``xxhash64`` gives."""
    return np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in terms), np.uint64, len(terms))


def _places(found: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (found ^ (found >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers distinct terms from 0 to their count, and tells all others by the stored terms.

    On each level a term that has its place to itself keeps it; the others go on to the next level.
    """

    def __init__(self, terms: list[bytes]):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, numbers, taken = hashes(terms), np.full(len(terms), -1, np.int64), 0
        waiting = np.arange(len(terms))
        while len(waiting) and len(self.levels) < MOST_LEVELS:
            size = int(len(waiting) * ROOM) + 1
            places = _places(left, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            before = taken + np.concatenate([[0], np.cumsum(alone)[:-1]])
            kept = alone[places]
            numbers[waiting[kept]] = before[places[kept]]
            self.levels.append((alone, before.astype(np.int32)))
            taken += int(alone.sum())
            left, waiting = left[~kept], waiting[~kept]
        numbers[waiting] = np.arange(taken, len(terms))
        self.rest = {terms[i]: int(numbers[i]) for i in waiting}
        in_order = np.empty(len(terms), np.int64)
        in_order[numbers] = np.arange(len(terms))
        self.terms = pa.array([terms[i] for i in in_order], pa.binary())

    def numbers(self, terms: list[bytes], found: np.ndarray) -> np.ndarray:
        """Each term's number, given its hash too; -1 for an unknown term."""
        numbers = np.full(len(terms), -1, np.int64)
        waiting = np.arange(len(terms))
        for level, (alone, before) in enumerate(self.levels):
            places = _places(found[waiting], level, len(alone))
            here = alone[places]
            numbers[waiting[here]] = before[places[here]]
            waiting = waiting[~here]
        for i in waiting if self.rest else ():
            numbers[i] = self.rest.get(terms[i], -1)
        # An unknown term may fall on a known one's place, so the terms themselves are compared.
        stored = self.terms.take(pa.array(numbers, mask=numbers < 0))
        same = pc.fill_null(pc.equal(stored, pa.array(terms, pa.binary())), False).to_numpy(zero_copy_only=False)
        return np.where(same, numbers, -1)

"""Cut a table into key ranges of exact size, without sorting it first.

Keys are pairs of longs.  Each round counts, in every partition, the exact
rows and bytes below a few hundred candidate boundaries, and puts the next
candidates between the two that enclose each wanted cut, until each cut is
within its tolerance or no key is left to cut at.  A round returns a row of
sums for each candidate, however large the table is.  Afterwards the data
needs one exchange, and each range knows how many rows lie below it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBES = 48
MOST_PROBES = 1 << 14  # in one round; with more cuts to find, each gets fewer
# A row counts as this many bytes more when ranges are balanced for tasks.
ROW_COST = 256
_HALF = 1 << 63


@dataclass(frozen=True)
class Goal:
    """A wanted cut: below it lies the share ``at`` of all bytes, give or take ``slack``.

    With ``for_task`` each row also counts for ``ROW_COST`` bytes, so that many
    small rows fill a range as a few large ones do.
    """

    at: float
    slack: float
    for_task: bool = False


@dataclass(frozen=True)
class Cut:
    """Rows whose key is less lie below; ``bytes`` and ``rows`` are their exact sums."""

    key: int
    bytes: int = 0
    rows: int = 0

    @property
    def pair(self) -> tuple[int, int]:
        return (self.key >> 64) - _HALF, (self.key & (2**64 - 1)) - _HALF

    def weight(self, goal: Goal) -> int:
        return self.bytes + ROW_COST * self.rows * goal.for_task


def _key(pair) -> int:
    return (pair[0] + _HALF) << 64 | (pair[1] + _HALF)


def places(a: np.ndarray, b: np.ndarray, pairs: list[tuple[int, int]]) -> np.ndarray:
    """For each pair, how many of the keys ``(a, b)``, sorted, are less."""
    firsts = np.array([p[0] for p in pairs], dtype=np.int64)
    low, high = np.searchsorted(a, firsts), np.searchsorted(a, firsts, "right")
    for i in np.flatnonzero(low < high):
        low[i] += np.searchsorted(b[low[i] : high[i]], pairs[i][1])
    return low


def _sums_between(keys: DataFrame, cuts: list[Cut]) -> dict[int, tuple]:
    """For each gap between cuts that has rows: bytes, rows, least and greatest key."""
    pairs = [c.pair for c in cuts]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, size = (np.asarray(c) for c in batch.columns)
            order = np.lexsort((b, a))
            a, b, size = a[order], b[order], size[order]
            edges = np.concatenate([[0], places(a, b, pairs), [len(a)]])
            gaps = np.flatnonzero(np.diff(edges))
            first, last = edges[gaps], edges[gaps + 1] - 1
            columns = gaps, np.add.reduceat(size, first), last - first + 1, a[first], b[first], a[last], b[last]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list("gsnabcd"))

    found = keys.mapInArrow(count, "g long, s long, n long, a long, b long, c long, d long").groupBy("g")
    rows = found.agg(F.sum("s"), F.sum("n"), F.min(F.struct("a", "b")), F.max(F.struct("c", "d"))).collect()
    return {r[0]: (r[1], r[2], _key(r[3]), _key(r[4])) for r in rows}


def find_cuts(keys: DataFrame, goals: list[Goal]) -> tuple[list[Cut], Cut]:
    """The cut for each goal, and the end of the table with its whole sums.

    ``keys`` has three long columns without nulls: the key pair and the bytes.
    It is read once for each round, so it should be stored.  Equal keys stay
    together.  An empty table gives cuts with nothing below them.
    """
    whole = _sums_between(keys, []).get(0)
    if whole is None:
        return [Cut(0)] * len(goals), Cut(0)
    start, end = Cut(whole[2]), Cut(whole[3] + 1, whole[0], whole[1])
    around = {g: (start, end) for g in goals}
    found: dict[Goal, Cut] = {}
    while around:
        probes = {start.key, end.key}
        brackets = {(low.key, high.key) for low, high in around.values()}
        steps = max(1, min(PROBES, MOST_PROBES // len(brackets))) + 1
        for low, high in brackets:
            probes |= {low + (high - low) * i // steps for i in range(steps + 1)}
        ordered = [Cut(k) for k in sorted(probes)]
        gaps = _sums_between(keys, ordered)
        size = rows = 0
        known = []
        for i, cut in enumerate(ordered):
            more = gaps.get(i, (0, 0))
            size, rows = size + more[0], rows + more[1]
            known.append(Cut(cut.key, size, rows))
        weights = {t: [c.bytes + ROW_COST * c.rows * t for c in known[:-1]] for t in (False, True)}
        for goal in list(around):
            wanted = goal.at * end.weight(goal)
            i = bisect_right(weights[goal.for_task], wanted) - 1
            low, high = known[i], known[i + 1]
            near = min(low, high, key=lambda c: abs(c.weight(goal) - wanted))
            _, _, least, greatest = gaps.get(i + 1, (0, 0, 0, 0))
            if least == greatest or abs(near.weight(goal) - wanted) <= goal.slack * end.weight(goal):
                found[goal] = near
                del around[goal]
            else:  # no row lies outside these two, so the sums below them are the same
                around[goal] = Cut(least, low.bytes, low.rows), Cut(greatest + 1, high.bytes, high.rows)
    return [found[g] for g in goals], end


def range_number(a: Column, b: Column, cuts: list[Cut]) -> Column:
    """How many of the ``cuts``, in order, are at or below the key ``(a, b)``."""
    pairs = [c.pair for c in cuts]

    @F.pandas_udf("int")
    def number(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = a.to_numpy(), b.to_numpy()
        order = np.lexsort((y, x))
        edges = places(x[order], y[order], pairs)
        out = np.empty(len(x), dtype=np.int32)
        out[order] = np.searchsorted(edges, np.arange(len(x)), "right")
        return pd.Series(out)

    return number(a, b)


"""64-bit hashes of words and word windows, and a fixed-size membership filter.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.
Everything is vectorised over one text at a time.  Long texts are hashed in
slices, so the working memory does not grow with the text beyond its words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
_rng = np.random.default_rng(2024)
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
BYTE_CODES[~IS_WORD] = 0
POWERS = np.multiply.accumulate(np.full(4096, 0x9E3779B97F4A7C15, dtype=np.uint64))
WINDOW_CODES = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _slice_hashes(data: np.ndarray) -> np.ndarray:
    inside = IS_WORD[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if inside[:1].any():
        starts = np.concatenate([[0], starts])
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    first = starts[0]
    place = np.arange(first, len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    codes = BYTE_CODES[data[first:]] * POWERS[place % len(POWERS)]
    far = place >= len(POWERS)
    if far.any():  # words longer than the table of powers
        codes[far] = mix(codes[far] + place[far].astype(np.uint64) * inside[first:][far])
    return mix(np.add.reduceat(codes, starts - first))


def word_hashes(text: bytes | None) -> np.ndarray:
    """One hash for each word of a UTF-8 text, in order; none for null."""
    data = np.frombuffer(text or b"", dtype=np.uint8)
    if len(data) <= SLICE_BYTES:
        return _slice_hashes(data)
    parts, at = [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data) and IS_WORD[data[end]]:  # a word is never cut
            step = np.flatnonzero(~IS_WORD[data[end : end + SLICE_BYTES]])
            end = min(end + (step[0] if len(step) else SLICE_BYTES), len(data))
        parts.append(_slice_hashes(data[at:end]))
        at = end
    return np.concatenate(parts)


def window_hashes(words: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """A hash for each window start: of the words at ``places`` in the window."""
    count = len(words) - places[-1]
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in places:
        total += words[k : k + count] * WINDOW_CODES[k]
    return mix(total)


def shingles(text: bytes | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(text)
    if len(words) >= width:
        return np.unique(window_hashes(words, tuple(range(width))))
    if not len(words):
        return words
    return mix(np.sum(words * WINDOW_CODES[: len(words)], keepdims=True) + np.uint64(len(words)))


class BitFilter:
    """Says of a hash "maybe seen" or "never seen"; 2 MB whatever it holds.

    The more it holds, the more often it says "maybe", so whoever uses it
    checks those afterwards.
    """

    BITS = 24

    def __init__(self, slots: np.ndarray):
        bits = np.zeros(1 << self.BITS, dtype=bool)
        bits[slots] = True
        self.packed = np.packbits(bits, bitorder="little")

    @classmethod
    def slot(cls, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - cls.BITS)).astype(np.int64)

    def maybe(self, hashes: np.ndarray) -> np.ndarray:
        slots = self.slot(hashes)
        return (self.packed[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def slots_of(hashes: DataFrame) -> BitFilter:
    """A filter that knows all values of a one-column table of hashes (longs).

    The bits are joined 32 by 32 before they reach the driver, which gets half
    a million rows at most.
    """
    slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - BitFilter.BITS)
    words = hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 5).alias("word"))
    rows = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")).collect()
    slots = [row.word * 32 + bit for row in rows for bit in range(32) if row.bits >> bit & 1]
    return BitFilter(np.array(slots, dtype=np.int64))

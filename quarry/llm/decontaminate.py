"""Find benchmark passages in documents, also where words were replaced.

Each window of ten words is hashed under a few fixed masks that each ignore
some of its words, so a window still matches when a word under a gap was
changed.  The hashes of the documents are joined with those of the benchmark.
At each hit the two texts are laid over each other and compared word by word.
Of the stretches with over four fifths of their words equal, the one with the
most equal words decides.

Both sides stay in Spark, so the benchmark may be of any size.  A bit filter
of fixed size, made from its hashes, first leaves out the documents and
windows that can't match; the join decides on the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.hashing import BitFilter, slots_of, window_hashes, word_hashes
from quarry.llm.storage import store

# Word places that count in a window of ten; each pair of masks differs widely.
MASKS = [(0, 1, 3, 4, 7, 9), (0, 2, 3, 6, 8, 9), (0, 1, 2, 5, 6, 9)]
SPAN = 10
WHOLE = 5  # a text of fewer words is no passage; it matches only as a whole text
MISMATCH_COST = 4  # a stretch scores above 0 only if over 4/5 of its words are equal


def seeds(words: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's windows, and where each starts.

    Windows of ten words count under each mask, those of the shorter
    ``lengths`` whole.  A text of under five words has one hash of all of them.
    """
    if len(words) < WHOLE:
        masks = [tuple(range(len(words)))] if len(words) else []
    else:
        masks = MASKS + [tuple(range(n)) for n in lengths if n >= WHOLE]
    found = [window_hashes(words, mask) for mask in masks]
    if not found:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    return np.concatenate(found), np.concatenate([np.arange(len(h)) for h in found])


def best_stretch(ours: np.ndarray, theirs: np.ndarray) -> tuple[int, int, int]:
    """Of two word rows laid over each other: first word, length and equal words of the best stretch.

    It begins and ends with an equal word.
    """
    equal = ours == theirs
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH_COST))])
    # the furthest end of each start is the last place with a higher score
    highest_after = np.maximum.accumulate(score[::-1])[::-1]
    ends = np.maximum(np.searchsorted(-highest_after, -score) - 1, np.arange(len(score)))
    count = np.concatenate([[0], np.cumsum(equal)])
    start = int((count[ends] - count).argmax())
    places = start + np.flatnonzero(equal[start : ends[start]])
    if not len(places):
        return 0, 0, 0
    return int(places[0]), int(places[-1] - places[0]) + 1, len(places)


def _filter_of(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Says which hashes may be among the given ones, by two parts of each hash; 4 MB in all."""
    name = hashes.columns[0]
    high, low = slots_of(hashes), slots_of(hashes.select(F.shiftleft(name, BitFilter.BITS)))
    return lambda h: high.maybe(h) & low.maybe(h << np.uint64(BitFilter.BITS))


def _hashed(texts: DataFrame, lengths: list[int] | None = None, maybe: Callable | None = None) -> DataFrame:
    """A stored table of ``row_no, id, words, seeds`` for a table of ids and texts.

    ``words`` are hashes, ``seeds`` those of the windows with their places.
    With ``maybe`` only the windows that pass it stay, and the texts that have one.
    Without ``lengths`` a text of under ten words counts whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, text in enumerate(batch.column(1)):
                words = word_hashes(text.as_py())
                own = [len(words)] if len(words) < SPAN else []
                hashes, places = seeds(words, own if lengths is None else lengths)
                if maybe is not None:
                    chosen = maybe(hashes)
                    hashes, places = hashes[chosen], places[chosen]
                if len(hashes):
                    pairs = [pa.array(hashes.view(np.int64)), pa.array(places, pa.int64())]
                    lists = [pa.array(words.view(np.int64)), pa.StructArray.from_arrays(pairs, ["hash", "place"])]
                    lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in lists]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(number, 1), *lists], ["id", "words", "seeds"])

    found = texts.mapInArrow(run, "id long, words array<long>, seeds array<struct<hash: long, place: long>>")
    # stored with their numbers, so that these stay the same
    return store(found.withColumn("row_no", F.monotonically_increasing_id()), "word-hashes")


STRETCH = StructType([StructField(name, LongType()) for name in ("word", "n_words", "n_equal")])


@F.arrow_udf(STRETCH)
def _best(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    found = [best_stretch(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(ours, theirs)]
    columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], STRETCH.names)


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_equal: int = 10,
) -> DataFrame:
    """The benchmark items that each document shares a passage with, a row for each.

    Returns the id column, ``item_id``, the first ``word`` of the passage, its
    ``n_words`` and how many of them are equal, ``n_equal``: at least
    ``min_equal``, or the whole item if that is shorter.  An item of under
    five words is found only where it is a document's whole text.  Null and
    empty texts share nothing.  Rows that repeat an id, or have none, are
    documents or items of their own.  Ids are whole numbers.
    """

    def texts(table: DataFrame, key: str, text: str) -> DataFrame:
        return table.select(F.col(key).cast("long"), F.col(text).cast("binary"))

    items = _hashed(texts(benchmark, item_col, item_text_col))
    size = F.size("words").alias("size")
    windows = items.select(F.col("row_no").alias("item_row"), size, F.explode("seeds").alias("theirs"))
    windows = windows.select("item_row", "size", F.col("theirs.hash").alias("hash"), F.col("theirs.place").alias("item_place"))
    short = items.select(size).where(F.col("size") < SPAN).distinct().collect()  # nine at most
    found = _hashed(texts(docs, id_col, text_col), [r.size for r in short], _filter_of(windows.select("hash")))

    seeds_of_docs = found.select("row_no", F.explode("seeds").alias("ours")).select("row_no", "ours.*")
    shift = (F.col("place") - F.col("item_place")).alias("shift")
    laid_over = seeds_of_docs.join(windows, "hash").select("row_no", "item_row", "size", shift).distinct()

    # only the words that lie over each other go on
    low = F.greatest("shift", F.lit(0))
    length = (F.least(F.size("words"), F.col("shift") + F.col("size")) - low).cast("int")
    ours = laid_over.join(found.select("row_no", "id", "words"), "row_no").select(
        "row_no", "id", "item_row", low.alias("low"), (low - F.col("shift")).alias("item_low"),
        F.slice("words", (low + 1).cast("int"), length).alias("ours"),
    )
    theirs = items.select(F.col("row_no").alias("item_row"), F.col("id").alias("item_id"), "words")
    part = F.slice("words", (F.col("item_low") + 1).cast("int"), F.size("ours"))
    compared = ours.join(theirs, "item_row").select("*", _best("ours", part).alias("best"))
    enough = F.col("best.n_equal") >= F.least(F.lit(min_equal), F.size("words"))
    order = F.struct(-F.col("best.n_equal"), F.col("low") + F.col("best.word"), F.col("best.n_words").alias("n_words"))
    best = compared.where(enough).groupBy("row_no", "id", "item_row", "item_id").agg(F.min(order).alias("best"))
    fields = F.col("best").cast("struct<fewer: long, word: long, n_words: long>")
    return best.select("id", "item_id", fields.alias("best")).select(
        F.col("id").alias(id_col), "item_id", "best.word", "best.n_words", (-F.col("best.fewer")).alias("n_equal")
    )

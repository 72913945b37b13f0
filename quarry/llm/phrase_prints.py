"""Fingerprint documents by the phrases that Lempel-Ziv compression finds in them.

A text is parsed as LZ78 does: each phrase is the shortest run of characters
that is not yet in the text's own dictionary.  Texts that would compress well
together share many phrases.  The phrase set is reduced to a minimum hash in
each of 128 bins; the share of equal bins estimates how much of two phrase
sets is common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.cuts import Goal, find_cuts, range_number
from quarry.llm.hashing import POWERS, mix
from quarry.llm.storage import store

BINS = 128
LAST = (1 << 63) - 1  # rows without an id come last


def add_phrases(text: str, phrases: dict[str, None], begun: str = "") -> str:
    """Parse ``text`` into ``phrases``, from the ``begun`` one; return what is begun at its end."""
    for letter in text:
        begun += letter
        if begun not in phrases:
            phrases[begun] = None
            begun = ""
    return begun


def fingerprint(text: str, phrases: dict[str, None]) -> str:
    """Two hex digits for each bin: 00 if it is empty, else 01 to ff from its least hash.

    The phrases stand one after another in the text, so they are hashed there.
    """
    if not phrases:
        return "00" * BINS
    sizes = np.fromiter(map(len, phrases), dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    letters = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)[: sizes.sum()].astype(np.uint64)
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    hashes = mix(np.add.reduceat(mix(letters + np.uint64(1)) * POWERS[place % len(POWERS)], starts))
    least = np.full(BINS, 2**64 - 1, dtype=np.uint64)
    np.minimum.at(least, (hashes >> np.uint64(57)).astype(np.int64), hashes)
    digits = np.where(least == 2**64 - 1, 0, mix(least) % np.uint64(255) + np.uint64(1))
    return digits.astype(np.uint8).tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated share of common phrases, 0 to 1; two texts without phrases are alike."""
    a, b = (np.frombuffer(bytes.fromhex(p), dtype=np.uint8) for p in (one, other))
    filled = (a | b) > 0
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id and its ``fingerprint``.  A null text counts as empty."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                phrases: dict[str, None] = {}
                add_phrases(text.as_py() or "", phrases)
                found.append(fingerprint(text.as_py() or "", phrases))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=["id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(prints, f"id {id_type}, fingerprint string")
    return found.withColumnRenamed("id", id_col)


def half_edited_likeness(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", range_bytes: int = 16 << 20
) -> DataFrame:
    """How fingerprints take an edit of half the text, measured on every document.

    The edited text of a document has its last half, rounded down, replaced by
    as many letters from the start of the next document (all of it, if that
    is shorter).  Next is by id; rows of one id follow by a hash of their text,
    rows without an id come last, and the first document comes after the last.

    Columns: the id as a long, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the fingerprint to the edited
    text's (``near_edited``) and to the next document's (``near_next``).

    Documents move once, into ranges of ids of about ``range_bytes`` text.  The
    first document of each range is also sent to the range before, which needs
    it as its last document's next.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("a"),
        F.xxhash64(text).alias("b"),
        text.alias("text"),
    )
    keys = store(rows.select("a", "b", F.octet_length("text").cast("long").alias("size")), "phrase-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    count = -(-total // range_bytes) or 1
    cuts, _ = find_cuts(keys, [Goal(i / count, 0.1 / count, for_task=True) for i in range(1, count)])
    number = range_number(F.col("a"), F.col("b"), cuts)
    firsts = keys.groupBy(number.alias("range")).agg(F.min(F.struct("a", "b")).alias("first")).orderBy("range").collect()
    first_of = {r["range"]: tuple(r["first"]) for r in firsts}  # a row for each range
    used = list(first_of)
    before = {r: used[i - 1] for i, r in enumerate(used)}
    at = F.col("range") + 1
    a, b = ([first_of.get(r, (0, 0))[k] for r in range(len(cuts) + 1)] for k in (0, 1))
    leads = (F.element_at(F.lit(a), at) == F.col("a")) & (F.element_at(F.lit(b), at) == F.col("b"))
    back = F.element_at(F.lit([before.get(r, 0) for r in range(len(cuts) + 1)]), at).cast("int")
    sent = rows.withColumn("range", number).select(
        "*", F.posexplode(F.when(leads, F.array("range", back)).otherwise(F.array("range"))).alias("borrowed", "to")
    )
    placed = sent.repartitionById(len(cuts) + 1, "to").sortWithinPartitions("borrowed", "a", "b")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, []
        for batch in batches:
            for row in range(len(batch)):
                own_id, text, borrowed = (c[row].as_py() for c in batch.columns)
                kept = len(text) - len(text) // 2
                phrases: dict[str, None] = {}
                begun = add_phrases(text[:kept], phrases)
                half = dict(phrases)
                add_phrases(text[kept:], phrases, begun)
                own = fingerprint(text, phrases)
                if held:
                    last_id, last_text, last_half, last_begun, last = held
                    cut = len(last_text) // 2
                    edited = last_text[: len(last_text) - cut] + text[:cut]
                    add_phrases(text[:cut], last_half, last_begun)
                    changed = fingerprint(edited, last_half)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    done.append(
                        (last_id, len(last_text), digest, last, changed, likeness(last, changed), likeness(last, own))
                    )
                held = None if borrowed else (own_id, text, half, begun, own)
                if borrowed:
                    break
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
                done = []

    text_type, real = pa.string(), pa.float64()
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), text_type, text_type, text_type, real, real])))
    found = placed.select("id", "text", "borrowed").mapInArrow(
        measure,
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
    return found.withColumnRenamed("id", id_col)

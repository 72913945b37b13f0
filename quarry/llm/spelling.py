"""Group the spelling variants of a corpus's words: words one letter apart, led by the most frequent.

Two words one edit apart agree in the first or in the last half of their
letters.  So words are grouped by each half, and only the zone between the
agreed letters is compared.  Where many words agree in a half, the zone is
halved in turn, until groups are small.  Each pair meets in exactly one group.

A group is a sorted list.  Its words are scanned in order through a banded
edit matrix against all words of the group at once: a word takes over the rows
of the letters it shares with the word before it, and words that are more than
one edit from a shared prefix are left out for the whole range that has it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import store

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
CROWD = 4096  # words; larger groups are split
HELD_WORDS = 1 << 18  # distinct words that a task counts before it hands them on
NO_LIMIT = 1 << 30


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs, A-Z lowered; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                lowered = (text.as_py() or "").encode().lower().decode()  # bytes know no letters but A-Z
                counts.update([w for w in LETTERS.findall(lowered) if len(w) >= min_letters])
                if len(counts) > HELD_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    words = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _steps() -> np.ndarray:
    """The banded edit matrix as a table of steps: state + matches to next state.

    A state holds the distances of a prefix of one word to the three prefixes of
    another that are a letter shorter, as long, and a letter longer, with 2 for
    all from 2 up.  States are multiples of 8; matches are three bits, for the
    new letter against the last letter of each of the new three prefixes.
    """
    steps = np.zeros(256, dtype=np.uint8)
    for (shorter, same, longer), matches in product(product(range(3), repeat=3), range(8)):
        one = min(shorter + 1 - (matches & 1), same + 1, 2)
        two = min(same + 1 - (matches >> 1 & 1), longer + 1, one + 1, 2)
        three = min(longer + 1 - (matches >> 2), two + 1, 2)
        steps[_state(shorter, same, longer) + matches] = _state(one, two, three)
    return steps


def _state(shorter: int, same: int, longer: int) -> int:
    return 8 * (9 * shorter + 3 * same + longer)


STEPS, START, FAR = _steps(), _state(2, 0, 1), _state(2, 2, 2)
# ONE_EDIT[state + k]: whether the distance to the prefix k is 1 (3: pairs that are compared elsewhere)
ONE_EDIT = np.zeros(256, dtype=bool)
for _distances in product(range(3), repeat=3):
    for _k in range(3):
        ONE_EDIT[_state(*_distances) + _k] = _distances[_k] == 1


def near_in_group(zones: list[str], size: int, starts: list[str] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """For each zone, the places of the zones one edit away; those without any are left out.

    Zones have ``size`` letters or one fewer, and two shorter ones are not
    compared.  Nor are those for which ``starts`` has the same text.
    """
    letters = np.zeros((size + 3, len(zones)), dtype=np.uint32)
    for place, zone in enumerate(zones):
        letters[1 : len(zone) + 1, place] = np.frombuffer(zone.encode("utf-32-le"), np.uint32)
    shorter = np.array([len(z) < size for z in zones])
    ends = {size: np.where(shorter, 0, 1).astype(np.uint8), size - 1: np.where(shorter, 3, 2).astype(np.uint8)}
    numbers: dict[str, int] = {}
    start = np.array([numbers.setdefault(s, len(numbers)) for s in starts or ()])
    matches: dict[str, np.ndarray] = {}
    # for each letter of the word at hand: the states, and the words they are of (None: all)
    rows: list[tuple[np.ndarray, np.ndarray | None]] = [(np.full(len(zones), START, dtype=np.uint8), None)]
    before = ""
    for place, zone in enumerate(zones):
        shared, most = 0, min(len(before), len(zone), len(rows) - 1)
        while shared < most and zone[shared] == before[shared]:
            shared += 1
        del rows[shared + 1 :]
        before = zone
        states, who = rows[-1]
        for depth in range(shared, len(zone)):
            letter = zone[depth]
            bits = matches.get(letter)
            if bits is None:
                equal = (letters == ord(letter)).astype(np.uint8)
                bits = matches[letter] = equal[:-2] | equal[1:-1] << 1 | equal[2:] << 2
            states = STEPS[states + (bits[depth] if who is None else bits[depth][who])]
            near = states != FAR
            if 2 * np.count_nonzero(near) < len(states):
                who = np.flatnonzero(near) if who is None else who[near]
                states = states[near]
            rows.append((states, who))
        if len(states) == 1:
            continue  # only the word itself is left
        end = ends[len(zone)]
        found = np.flatnonzero(ONE_EDIT[states + (end if who is None else end[who])])
        if who is not None:
            found = who[found]
        if starts:
            found = found[start[found] != start[place]]
        if len(found):
            yield place, found


def _halved(longest: Column, first: Column, last: Column, within: Column) -> Column:
    """The two ways in which words that agree in ``first`` and ``last`` letters can agree in more."""
    half = F.floor((longest - first - last) / 2).cast("int")
    fields = ("first", "last", "within")
    ways = [(first + half, last, within), (first, last + half, F.least(within, first + half))]
    return F.array(*[F.struct(*[c.alias(f) for c, f in zip(way, fields)]) for way in ways])


def _placed(words: DataFrame, crowd: int) -> DataFrame:
    """Each word in its groups: ``group, longest, first, last, within, word, n``.

    The words of a group agree in their ``first`` and ``last`` letters and have
    ``longest`` letters or one fewer.  Pairs that agree in more than ``within``
    letters at the start are in another group.
    """

    def grouped(rows: DataFrame) -> DataFrame:
        rows = rows.select("word", "n", "longest", F.explode(_halved(*map(F.col, ("longest", "first", "last", "within")))).alias("way"))
        rows = rows.select("word", "n", "longest", "way.*")
        ends = F.substring("word", F.lit(1), F.col("first")), F.right("word", F.col("last"))
        return rows.withColumn("group", F.concat_ws(" ", "longest", "first", "last", "within", *ends))

    length = F.length("word")
    start = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longest"), *[F.lit(v).alias(c) for c, v in (("first", 0), ("last", 0), ("within", NO_LIMIT))])
    placed = grouped(start)
    while True:
        wide = placed.where("longest - first - last > 1")
        crowded = store(wide.groupBy("group").count().where(F.col("count") > crowd).select("group"), "crowded-groups")
        if crowded.isEmpty():
            return placed
        split = grouped(placed.join(crowded, "group", "left_semi").drop("group"))
        placed = store(placed.join(crowded, "group", "left_anti").unionByName(split), "spelling-groups")


def near_words(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``word, n_near, form, form_n`` for each word that another one is near to.

    ``words`` has distinct ``word`` and their ``n``.  Near are words that differ
    by one letter added, left out or changed; ``form`` is the most frequent of
    them, on equal ``n`` the first by code point.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []

        def found() -> Iterator[tuple]:
            if len(held) < 2:
                return
            longest, first, last, within = held[0][:4]
            own = [row[4] for row in held]
            counts = np.array([row[5] for row in held])
            zones = [w[first : len(w) - last] for w in own]
            starts = [w[:within] for w in own] if within < NO_LIMIT else None
            for place, near in near_in_group(zones, longest - first - last, starts):
                most = near[np.argmax(counts[near])]
                yield own[place], len(near), -int(counts[most]), own[most]

        for batch in batches:
            rows = []
            for key, *row in zip(*[c.to_pylist() for c in batch.columns]):
                if key != group:
                    rows += found()
                    group, held = key, []
                held.append(row)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in found()], schema)

    schema = pa.schema([("word", pa.string()), ("near", pa.int64()), ("rank", pa.int64()), ("other", pa.string())])
    columns = ["group", "longest", "first", "last", "within", "word", "n"]
    placed = _placed(words, crowd).select(*columns).repartition("group").sortWithinPartitions("group", "word")
    pairs = placed.mapInArrow(scan, "word string, near long, rank long, other string").groupBy("word")
    best = pairs.agg(F.sum("near").alias("n_near"), F.min(F.struct("rank", "other")).alias("best"))
    return best.select("word", "n_near", F.col("best.other").alias("form"), (-F.col("best.rank")).alias("form_n"))


def group_variants(words: DataFrame, times: int = 10, crowd: int = CROWD) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    ``words`` has distinct ``word`` and their ``n``.  ``form`` is the word's most
    frequent near word (see ``near_words``) if that is at least ``times`` as
    frequent, else null.  ``root`` is where following forms ends, the word
    itself if it has none.
    """
    words = store(words.select("word", "n"), "words")
    near = words.join(near_words(words, crowd), "word", "left")
    chosen = F.col("form_n") >= times * F.col("n")
    table = store(
        near.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(chosen, F.col("form")).alias("form"), F.when(chosen, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = table.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles how far a word has followed its forms
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        roots = stepped.select("word", "root")
        if stepped.where("next is not null").isEmpty():
            break
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
